SELECT terminal_city AS from_city, lead_city AS to_city, count(*) AS hop_count,
       count(DISTINCT client_id) AS client_count,
       median(epoch(lead_date - transaction_date)) AS median_seconds
FROM {fraud_city_hop}
GROUP BY ALL
