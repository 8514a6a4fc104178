WITH report AS MATERIALIZED {daily_load_and_report}
SELECT batch_date AS run_day, 'report_' || batch_date || '.csv' AS export_name,
       (SELECT count(*) FROM report WHERE report_dt <= l.batch_date) AS export_rows,
       (SELECT count(*) FROM report WHERE report_dt = l.batch_date) AS day_rows,
       (SELECT count(DISTINCT nullif(passport, '')) FROM report WHERE report_dt <= l.batch_date)
           AS passport_count,
       if(row_number() OVER (ORDER BY batch_date DESC) <= 2, open_terminals, NULL) AS view_rows
FROM {daily_load} l
WHERE batch_date IN (SELECT batch_date FROM transaction_feed)
