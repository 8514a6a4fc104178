SELECT CASE grouping(terminal_city, terminal_type)
           WHEN 0 THEN 'day_city_type' WHEN 1 THEN 'day_city' ELSE 'day'
       END AS grain,
       day AS transaction_day, terminal_city, terminal_type, count(*) AS transaction_count,
       count(*) FILTER (oper_result = 'REJECT') AS reject_count,
       reject_count / transaction_count AS reject_share,
       coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amount
FROM {located}
GROUP BY day, ROLLUP (terminal_city, terminal_type)
