SELECT transaction_id, transaction_date, card_num, amount,
       CASE
           WHEN card_num IS NULL THEN 'no_card'
           WHEN card_num IN (SELECT card_num FROM bank_cards JOIN bank_accounts USING (account))
               THEN 'unknown_client'
           WHEN card_num IN (SELECT card_num FROM bank_cards) THEN 'unknown_account'
           ELSE 'unknown_card'
       END AS reason
FROM {transactions} ANTI JOIN {owners} USING (card_num)
