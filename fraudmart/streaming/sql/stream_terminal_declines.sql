SELECT terminal, time_bucket(INTERVAL 10 MINUTES, transaction_date) - earlier AS window_start,
       count(*) AS row_count, count(*) FILTER (oper_result = 'REJECT') AS reject_count,
       coalesce(sum(amount) FILTER (oper_result = 'REJECT'), 0)::DECIMAL(28, 2) AS reject_amount
FROM (
    SELECT *, unnest([INTERVAL 0 MINUTES, INTERVAL 10 MINUTES]) AS earlier
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM {on_time_rows} WHERE terminal IS NOT NULL)
)
GROUP BY ALL
HAVING reject_count >= 3 AND 2 * reject_count >= row_count
