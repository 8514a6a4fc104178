WITH operations AS (
    SELECT DISTINCT * EXCLUDE (row_id) FROM {on_time_rows} WHERE card_num IS NOT NULL
),
starts AS (
    SELECT card_num, transaction_date AS started_at FROM operations
    QUALIFY (
        lag(transaction_date) OVER (PARTITION BY card_num ORDER BY transaction_date)
        >= transaction_date - INTERVAL 20 MINUTES
    ) IS NOT TRUE
)
SELECT o.card_num, started_at, max(transaction_date) AS ended_at, count(*) AS row_count,
       count(*) FILTER (oper_result = 'REJECT') AS reject_count,
       coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amount
FROM operations o ASOF JOIN starts s ON o.card_num = s.card_num AND transaction_date >= started_at
GROUP BY ALL
HAVING row_count >= 3
