SELECT batch_date, row_number() OVER by_date AS step, lead(batch_date) OVER by_date AS next_date
FROM (SELECT DISTINCT batch_date FROM terminal_snapshots)
WINDOW by_date AS (ORDER BY batch_date)
