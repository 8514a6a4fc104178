SELECT client_id, transaction_id, transaction_date, terminal_city
FROM (
    SELECT client_id,
           unnest([first_id, second_id]) AS transaction_id,
           unnest([first_time, second_time]) AS transaction_date,
           unnest([first_city, second_city]) AS terminal_city,
           lower(nfc_normalize(trim(first_city))) = lower(nfc_normalize(trim(second_city))) AS alike
    FROM {fraud_city_pairs}
)
GROUP BY ALL
HAVING bool_and(alike)
