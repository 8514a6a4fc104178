-- Every chain of card, account and client rows.
SELECT card_num, account, valid_to, client_id, passport_num, passport_valid_to, phone,
       first_name || ' ' || patronymic || ' ' || last_name AS fio
FROM bank_cards
JOIN bank_accounts USING (account)
JOIN bank_clients ON client = client_id
