SELECT transaction_date AS event_dt, passport_num AS passport, fio, phone,
       'Попытка подбора суммы' AS event_type, day AS report_dt
FROM {day_probing_hits}
