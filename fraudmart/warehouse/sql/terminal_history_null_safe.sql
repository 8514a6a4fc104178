WITH marked AS (
    SELECT *,
           lag((step + 1, terminal_type, terminal_city, terminal_address))
               OVER (PARTITION BY terminal_id ORDER BY step)
               IS DISTINCT FROM (step, terminal_type, terminal_city, terminal_address) AS opens
    FROM {listed_terminals} JOIN {snapshot_days} USING (step, batch_date)
),
held AS (
    SELECT *,
           max(if(opens, batch_date, NULL)) OVER (PARTITION BY terminal_id ORDER BY step) AS since
    FROM marked
)
SELECT * FROM {versions_of_held}
