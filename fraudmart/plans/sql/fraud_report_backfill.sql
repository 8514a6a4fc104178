SELECT * FROM {fraud_bad_passport}
UNION ALL SELECT * FROM {fraud_bad_account}
UNION ALL SELECT * FROM {fraud_diff_cities}
UNION ALL SELECT * FROM {fraud_amount_probing}
