SELECT client_id, count(*) AS blocked_count,
       count(*) FILTER (oper_result = 'SUCCESS') AS passed_count,
       coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS passed_amount,
       min(transaction_date) AS first_time, max(transaction_date) AS last_time
FROM (
    SELECT DISTINCT client_id, t.* FROM dated t JOIN {owner_blocks} USING (card_num)
    WHERE since <= day
)
GROUP BY client_id
