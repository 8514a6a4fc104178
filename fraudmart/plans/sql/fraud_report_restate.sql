SELECT event_dt, passport, fio, phone, event_type, report_dt,
       count(*) FILTER (NOT is_new) AS copies_before, count(*) FILTER (is_new) AS copies_after
FROM (
    SELECT *, false AS is_new FROM {daily_load_and_report}
    UNION ALL
    SELECT *, true FROM {fraud_report_backfill}
)
WHERE report_dt IN (SELECT batch_date FROM transaction_feed)
GROUP BY ALL
HAVING copies_before <> copies_after
