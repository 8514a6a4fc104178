SELECT * FROM {transactions} WHERE transaction_date IS NOT NULL
