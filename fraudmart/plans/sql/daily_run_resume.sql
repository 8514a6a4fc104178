WITH report AS MATERIALIZED {daily_load_and_report}
SELECT batch_date AS run_day, transactions_added AS new_transactions,
       (SELECT count(*) FROM {blacklist_upsert} WHERE first_seen_dt = l.batch_date)
           AS new_passports,
       versions_opened AS new_versions,
       (SELECT count(*) FROM report WHERE report_dt = l.batch_date) AS report_rows
FROM {daily_load} l
WHERE batch_date IN (SELECT batch_date FROM transaction_feed)
