WITH unlisted AS (
    SELECT t.*,
           CASE
               WHEN EXISTS (
                   FROM terminal_snapshots s WHERE terminal_id = terminal AND s.batch_date < day
               ) THEN 'removed'
               WHEN terminal IN (SELECT terminal_id FROM terminal_snapshots) THEN 'not_yet_listed'
               ELSE 'never_listed'
           END AS status
    FROM dated t
    ASOF JOIN {snapshot_days} d ON t.day >= d.batch_date
    ANTI JOIN terminal_snapshots l ON l.batch_date = d.batch_date AND l.terminal_id = t.terminal
    WHERE terminal IS NOT NULL
)
SELECT terminal, status, count(*) AS transaction_count, count(DISTINCT card_num) AS card_count,
       coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amount,
       min(transaction_date) AS first_time, max(transaction_date) AS last_time
FROM unlisted
GROUP BY ALL
