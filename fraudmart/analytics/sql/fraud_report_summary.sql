SELECT CASE grouping(report_dt, event_type)
           WHEN 0 THEN 'day_rule' WHEN 1 THEN 'day' WHEN 2 THEN 'rule' ELSE 'total'
       END AS grain,
       report_dt, event_type, count(*) AS hit_count, count(DISTINCT passport) AS passport_count,
       min(event_dt) AS first_event, max(event_dt) AS last_event
FROM {fraud_report_backfill}
GROUP BY CUBE (report_dt, event_type)
HAVING count(*) > 0
