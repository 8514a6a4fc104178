WITH steps AS (SELECT *, (card_num, day) AS scope FROM dated)
SELECT transaction_id, card_num, transaction_date AS event_dt, passport_num AS passport, fio, phone,
       'Попытка подбора суммы' AS event_type, day AS report_dt
FROM {chain_ends} JOIN {owners} USING (card_num)
