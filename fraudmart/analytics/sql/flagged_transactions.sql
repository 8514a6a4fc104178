SELECT 'fraud_bad_passport' AS rule_name, transaction_id FROM {bad_passport_hits}
UNION SELECT 'fraud_bad_account', transaction_id FROM {bad_account_hits}
UNION SELECT 'fraud_amount_probing', transaction_id FROM {day_probing_hits}
UNION SELECT 'fraud_probing_per_card', transaction_id FROM {fraud_probing_per_card}
UNION SELECT 'fraud_city_pairs', unnest([first_id, second_id]) FROM {fraud_city_pairs}
