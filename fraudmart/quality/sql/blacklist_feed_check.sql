WITH entries AS (
    SELECT * FROM blacklist_feed
    WHERE passport IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY batch_date, passport)
),
batches AS (
    SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS previous_batch_date
    FROM (SELECT DISTINCT batch_date FROM blacklist_feed)
    QUALIFY date_trunc('month', batch_date) = date_trunc('month', previous_batch_date)
)
SELECT b.batch_date, p.passport, if(n.passport IS NULL, 'dropped', 'date_changed') AS issue,
       previous_batch_date, p.entry_date AS previous_entry_date, n.entry_date
FROM batches b
JOIN entries p ON p.batch_date = previous_batch_date
LEFT JOIN entries n ON n.batch_date = b.batch_date AND n.passport = p.passport
WHERE n.passport IS NULL OR n.entry_date IS DISTINCT FROM p.entry_date
