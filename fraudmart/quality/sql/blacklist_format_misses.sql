SELECT client_id, passport_num, passport AS listed_passport, min(batch_date) AS first_seen_dt
FROM bank_clients
JOIN blacklist_feed
    ON regexp_extract_all(passport_num, '[0-9]') = regexp_extract_all(passport, '[0-9]')
WHERE client_id IS NOT NULL
  AND regexp_matches(passport_num, '[0-9]')
  AND NOT EXISTS (FROM blacklist_feed exact WHERE exact.passport = passport_num)
GROUP BY ALL
