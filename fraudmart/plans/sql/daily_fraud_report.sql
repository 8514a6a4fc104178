SELECT * FROM {fraud_report_backfill}
WHERE report_dt = (SELECT max(batch_date) FROM transaction_feed)
