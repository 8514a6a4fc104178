WITH as_loaded AS MATERIALIZED {keyed_rows},
as_if_never_delivered AS MATERIALIZED (
    WITH withdrawn AS (SELECT max(batch_date) - 3 FROM main.transaction_feed),
    transaction_feed AS (FROM main.transaction_feed WHERE batch_date NOT IN (FROM withdrawn)),
    terminal_snapshots AS (FROM main.terminal_snapshots WHERE batch_date NOT IN (FROM withdrawn)),
    blacklist_feed AS (FROM main.blacklist_feed WHERE batch_date NOT IN (FROM withdrawn))
    FROM {keyed_rows}
)
SELECT table_name, key_value,
       coalesce(len(a.contents), 0) AS rows_before, coalesce(len(b.contents), 0) AS rows_after
FROM as_loaded a FULL JOIN as_if_never_delivered b USING (table_name, key_value)
WHERE a.contents IS DISTINCT FROM b.contents
