WITH counted AS (
    SELECT terminal AS terminal_id, count(*) AS transaction_count,
           count(*) FILTER (transaction_id IN (
               SELECT transaction_id FROM {bad_passport_hits}
               UNION SELECT transaction_id FROM {bad_account_hits}
               UNION SELECT transaction_id FROM {fraud_probing_per_card}
           )) AS flagged_count
    FROM dated
    GROUP BY terminal
)
SELECT terminal_city,
       row_number() OVER (
           PARTITION BY terminal_city ORDER BY flagged_count DESC, transaction_count, terminal_id
       )::INT AS city_rank,
       terminal_id, transaction_count, flagged_count,
       flagged_count / transaction_count AS flagged_share
FROM counted JOIN {listed_terminals} USING (terminal_id)
WHERE batch_date = (SELECT max(batch_date) FROM terminal_snapshots)
  AND terminal_city IS NOT NULL AND flagged_count > 0
QUALIFY city_rank <= 10
