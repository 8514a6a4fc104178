SELECT f.row_id, f.batch_date, transaction_id,
       CASE
           WHEN transaction_id IS NULL THEN 'null_id'
           WHEN k.batch_date = f.batch_date THEN 'repeat_in_batch'
           ELSE 'already_loaded'
       END AS reason,
       k.row_id AS kept_row_id,
       if(transaction_id IS NULL, NULL,
          (f.transaction_date, f.amount, f.card_num, f.oper_type, f.oper_result, f.terminal)
          IS DISTINCT FROM
          (k.transaction_date, k.amount, k.card_num, k.oper_type, k.oper_result, k.terminal)
       ) AS differs
FROM transaction_feed f LEFT JOIN {transactions} k USING (transaction_id)
WHERE f.row_id IS DISTINCT FROM k.row_id
