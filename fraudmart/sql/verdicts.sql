SELECT transaction_id, arg_max(is_fraud, case_id) AS is_fraud
FROM case_verdicts
WHERE is_fraud IS NOT NULL
GROUP BY transaction_id
