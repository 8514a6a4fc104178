SELECT passport AS passport_num,
       last(entry_date ORDER BY batch_date, row_id) AS entry_dt,
       min(batch_date) AS first_seen_dt
FROM blacklist_feed
WHERE passport IS NOT NULL
GROUP BY passport
