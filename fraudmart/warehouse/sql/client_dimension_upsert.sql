SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num,
       passport_valid_to, phone,
       min(c.create_dt) OVER client AS create_dt,
       nullif(coalesce(c.update_dt, c.create_dt), min(c.create_dt) OVER client) AS update_dt
FROM bank_clients c
WHERE client_id IS NOT NULL
WINDOW client AS (PARTITION BY client_id)
QUALIFY row_number() OVER (
    client ORDER BY coalesce(c.update_dt, c.create_dt) DESC, last_name DESC, first_name DESC,
        patronymic DESC, date_of_birth DESC, passport_num DESC, passport_valid_to DESC, phone DESC
) = 1
