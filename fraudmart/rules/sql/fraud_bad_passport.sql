SELECT transaction_date AS event_dt, passport_num AS passport, fio, phone,
       'Совершение операции при просроченном или заблокированном паспорте' AS event_type,
       day AS report_dt
FROM {bad_passport_hits}
