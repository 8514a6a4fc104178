SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal,
       batch_date, day AS transaction_day
FROM {transactions}
