WITH seen AS {sightings}
SELECT a.client_id, a.transaction_id, a.transaction_date, a.terminal_city,
       count(*) AS partner_count, max(b.transaction_date) AS last_partner_time
FROM seen a JOIN seen b ON b.client_id = a.client_id AND b.day = a.day - 1
WHERE a.terminal_city <> b.terminal_city
  AND a.transaction_date <= b.transaction_date + INTERVAL 1 HOUR
GROUP BY ALL
