WITH dated AS {on_time_rows}, seen AS {sightings}
SELECT client_id, a.terminal_city, a.transaction_date AS event_dt,
       max(b.transaction_date) AS previous_time
FROM seen a JOIN seen b USING (client_id)
WHERE a.terminal_city <> b.terminal_city
  AND b.transaction_date BETWEEN a.transaction_date - INTERVAL 1 HOUR AND a.transaction_date
GROUP BY ALL
