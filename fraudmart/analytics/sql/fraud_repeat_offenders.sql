WITH RECURSIVE report AS MATERIALIZED {fraud_report_backfill},
streaks AS (
    SELECT passport, report_dt, 1::BIGINT AS streak FROM report
    UNION
    SELECT r.passport, r.report_dt, streak + 1
    FROM streaks s JOIN report r ON r.passport = s.passport AND r.report_dt = s.report_dt + 1
)
SELECT passport, count(*) AS hit_count, count(DISTINCT event_type) AS rule_count,
       count(DISTINCT report_dt) AS day_count, min(event_dt) AS first_event,
       max(event_dt) AS last_event, longest_streak
FROM report
JOIN (SELECT passport, max(streak) AS longest_streak FROM streaks GROUP BY ALL) USING (passport)
GROUP BY ALL
HAVING day_count >= 2
