SELECT DISTINCT transaction_id, transaction_date, card_num, client_id, reason
FROM transaction_feed JOIN {owner_blocks} USING (card_num)
WHERE transaction_id IS NOT NULL AND since <= transaction_date::DATE
