SELECT *, batch_date AS day FROM transaction_feed WHERE transaction_date::DATE = batch_date
