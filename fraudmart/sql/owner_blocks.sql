-- Every chain's reasons to be blocked, with the day from which each applies.
SELECT card_num, client_id, 'passport_expired' AS reason, passport_valid_to AS since FROM {owners}
UNION ALL
SELECT card_num, client_id, 'account_expired', valid_to FROM {owners}
UNION ALL
SELECT card_num, client_id, 'passport_blacklisted', batch_date
FROM {owners} JOIN blacklist_feed ON passport = passport_num
