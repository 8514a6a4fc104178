-- The label's short i is written as two code points, U+0438 U+0306.
SELECT transaction_date AS event_dt, passport_num AS passport, fio, phone,
       'Совершение операции при недействующем договоре' AS event_type,
       day AS report_dt
FROM {bad_account_hits}
