WITH dated AS (
    SELECT * FROM {transactions}
    WHERE batch_date <= day AND day IN (SELECT batch_date FROM transaction_feed)
)
SELECT * FROM {fraud_report_backfill}
