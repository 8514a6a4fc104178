SELECT (SELECT 'report_' || max(batch_date) || '.csv' FROM transaction_feed) AS export_name,
       strftime(event_dt, '%Y-%m-%d %H:%M:%S') AS event_dt,
       nullif(passport, '') AS passport, fio, nullif(phone, '') AS phone,
       event_type, report_dt::VARCHAR AS report_dt
FROM {daily_load_and_report}
