SELECT DISTINCT client_id FROM bank_clients JOIN blacklist_feed ON passport = passport_num
WHERE client_id IS NOT NULL
