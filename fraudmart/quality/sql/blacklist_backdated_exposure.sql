SELECT DISTINCT transaction_id, passport_num, transaction_date, amount, oper_result,
                entry_dt, first_seen_dt
FROM dated JOIN {owners} USING (card_num) JOIN {blacklist_upsert} USING (passport_num)
WHERE entry_dt <= day AND day < first_seen_dt
