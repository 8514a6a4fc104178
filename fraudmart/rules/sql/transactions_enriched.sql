SELECT transaction_id, transaction_date, amount, card_num, oper_result, terminal,
       account, client_id, passport_num, fio, phone, terminal_city
FROM {located} JOIN {owners} USING (card_num)
WHERE is_listed
