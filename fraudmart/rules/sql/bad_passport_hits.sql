SELECT * FROM dated t JOIN {owners} o USING (card_num)
WHERE passport_valid_to <= day
   OR EXISTS (FROM blacklist_feed b WHERE b.passport = o.passport_num AND b.batch_date <= t.day)
