WITH stored AS {transactions}, changes AS {terminal_snapshot_diff}, versions AS {terminal_history}
SELECT d AS batch_date,
       (SELECT count(*) FROM stored WHERE batch_date = d) AS transactions_added,
       (SELECT count(*) FROM transaction_feed ANTI JOIN stored USING (row_id) WHERE batch_date = d)
           AS transactions_rejected,
       (SELECT count(DISTINCT passport) FROM blacklist_feed WHERE batch_date <= d)
           AS blacklist_size,
       (SELECT count(*) FROM changes WHERE batch_date = d AND change_type <> 'deleted')
           AS versions_opened,
       (SELECT count(*) FROM changes WHERE batch_date = d AND change_type <> 'new')
           AS versions_closed,
       (SELECT count(*) FROM versions WHERE d BETWEEN effective_from::DATE AND effective_to::DATE)
           AS open_terminals
FROM (
    SELECT batch_date AS d FROM transaction_feed
    UNION SELECT batch_date FROM terminal_snapshots
    UNION SELECT batch_date FROM blacklist_feed
)
