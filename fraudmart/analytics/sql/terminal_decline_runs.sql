SELECT terminal, first(transaction_id ORDER BY place) AS first_id,
       min(transaction_date) AS started_at, max(transaction_date) AS ended_at,
       count(*) AS run_length, count(DISTINCT card_num) AS card_count,
       last(following_time ORDER BY place) AS next_time
FROM (
    SELECT *, row_number() OVER w AS place, lead(transaction_date) OVER w AS following_time,
           count(*) FILTER (oper_result IS DISTINCT FROM 'REJECT') OVER w AS run
    FROM dated
    WHERE terminal IS NOT NULL
    WINDOW w AS (PARTITION BY terminal ORDER BY transaction_date, transaction_id)
)
WHERE oper_result = 'REJECT'
GROUP BY terminal, run
HAVING run_length >= 4
