-- The rows of `steps` that end a chain of three among the rows of their `scope`.
SELECT *, lag(transaction_date, 2) OVER w AS started_at, lag(amount, 2) OVER w AS first_amount
FROM steps
WINDOW w AS (PARTITION BY scope ORDER BY transaction_date, transaction_id)
QUALIFY oper_result = 'SUCCESS'
    AND lag(oper_result) OVER w = 'REJECT' AND lag(oper_result, 2) OVER w = 'REJECT'
    AND first_amount > lag(amount) OVER w AND lag(amount) OVER w > amount
    AND transaction_date <= started_at + INTERVAL 20 MINUTES
