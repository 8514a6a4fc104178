SELECT day AS transaction_day, count(*) AS transaction_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM {transactions}
GROUP BY day
