-- The transactions at listed terminals, once for each client of their card.
SELECT DISTINCT client_id, transaction_id, transaction_date, day, terminal_city
FROM {located} JOIN {owners} USING (card_num)
WHERE is_listed
