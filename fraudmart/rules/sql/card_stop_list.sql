SELECT card_num, as_of, min(since) AS blocked_from,
       bool_or(reason = 'passport_expired') AS passport_expired,
       bool_or(reason = 'passport_blacklisted') AS passport_blacklisted,
       bool_or(reason = 'account_expired') AS account_expired
FROM {owner_blocks} JOIN (SELECT max(batch_date) AS as_of FROM blacklist_feed) ON since <= as_of
WHERE card_num IS NOT NULL
GROUP BY ALL
