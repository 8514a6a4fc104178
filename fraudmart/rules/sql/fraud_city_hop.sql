WITH people AS (
    SELECT * FROM bank_clients
    QUALIFY row_number() OVER (
        PARTITION BY client_id ORDER BY first_name NULLS FIRST, patronymic NULLS FIRST,
            last_name NULLS FIRST, phone NULLS FIRST
    ) = 1
)
SELECT client_id, transaction_id, first_name, patronymic, last_name, phone,
       transaction_date, lead(transaction_date) OVER in_order AS lead_date,
       terminal_city, lead(terminal_city) OVER in_order AS lead_city
FROM {sightings} JOIN people USING (client_id)
WINDOW in_order AS (PARTITION BY client_id, day ORDER BY transaction_date, transaction_id)
QUALIFY lead_city <> terminal_city AND lead_date <= transaction_date + INTERVAL 1 HOUR
