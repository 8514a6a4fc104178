WITH seen AS {sightings}
SELECT client_id, a.transaction_id AS first_id, b.transaction_id AS second_id,
       a.transaction_date AS first_time, b.transaction_date AS second_time,
       a.terminal_city AS first_city, b.terminal_city AS second_city
FROM seen a JOIN seen b USING (client_id, day)
WHERE a.terminal_city <> b.terminal_city
  AND (a.transaction_date, a.transaction_id) < (b.transaction_date, b.transaction_id)
  AND b.transaction_date <= a.transaction_date + INTERVAL 1 HOUR
