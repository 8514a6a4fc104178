-- Each transaction id's first row.
SELECT *, transaction_date::DATE AS day
FROM transaction_feed
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date, row_id) = 1
