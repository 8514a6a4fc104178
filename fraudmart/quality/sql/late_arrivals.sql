WITH counted AS (
    SELECT batch_date, day AS transaction_day, (batch_date - day)::INT AS days_late,
           count(*) AS transaction_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
    FROM {transactions}
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(if(o.batch_date <= c.batch_date, o.transaction_count, 0)) / sum(o.transaction_count)
    FROM counted o WHERE o.transaction_day = c.transaction_day
) AS share_delivered
FROM counted c
