SELECT *, (SELECT max(batch_date) FROM blacklist_feed WHERE passport = passport_num) AS last_seen_dt
FROM {blacklist_upsert}
