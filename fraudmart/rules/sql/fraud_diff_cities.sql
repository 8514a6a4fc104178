-- The label's short i is written as two code points, U+0438 U+0306.
WITH seen AS {sightings},
found AS (
    SELECT client_id, day, greatest(a.transaction_date, min(b.transaction_date)) AS event_dt
    FROM seen a JOIN seen b USING (client_id, day)
    WHERE a.terminal_city <> b.terminal_city
      AND abs(epoch_us(a.transaction_date) - epoch_us(b.transaction_date)) <= 3600000000
    GROUP BY client_id, day, a.terminal_city, a.transaction_date
),
people AS (
    SELECT client_id, passport_num,
           first_name || ' ' || patronymic || ' ' || last_name AS fio, phone
    FROM bank_clients
    QUALIFY row_number() OVER (
        PARTITION BY client_id ORDER BY passport_num NULLS FIRST, fio NULLS FIRST, phone NULLS FIRST
    ) = 1
)
SELECT event_dt, passport_num AS passport, fio, phone,
       'Совершение операций в разных городах в течение одного часа' AS event_type,
       day AS report_dt
FROM found JOIN people USING (client_id)
