WITH judged AS (SELECT transaction_id, is_fraud FROM dated JOIN {verdicts} USING (transaction_id))
SELECT rule_name, count(transaction_id) AS flagged_count, count(is_fraud) AS reviewed_count,
       count(*) FILTER (is_fraud) AS confirmed_count,
       confirmed_count / nullif(reviewed_count, 0) AS precision_rate,
       confirmed_count / (SELECT nullif(count(*), 0) FROM judged WHERE is_fraud) AS recall_rate
FROM (
    SELECT unnest([
        'fraud_bad_passport', 'fraud_bad_account', 'fraud_amount_probing',
        'fraud_probing_per_card', 'fraud_city_pairs'
    ]) AS rule_name
)
LEFT JOIN {flagged_transactions} USING (rule_name)
LEFT JOIN judged USING (transaction_id)
GROUP BY rule_name
