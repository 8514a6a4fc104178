SELECT transaction_id, card_num, transaction_date,
       count(*) OVER last_20m AS count_20m,
       count(*) FILTER (oper_result = 'REJECT') OVER last_20m AS rejects_20m,
       count(*) OVER last_1h AS count_1h,
       count(*) OVER last_24h AS count_24h,
       coalesce(sum(amount) FILTER (oper_result = 'SUCCESS') OVER last_24h, 0)::DECIMAL(28, 2)
           AS success_amount_24h
FROM dated
WHERE card_num IS NOT NULL
WINDOW by_time AS (PARTITION BY card_num ORDER BY transaction_date),
       last_20m AS (by_time RANGE INTERVAL 20 MINUTES PRECEDING),
       last_1h AS (by_time RANGE INTERVAL 1 HOUR PRECEDING),
       last_24h AS (by_time RANGE INTERVAL 1 DAY PRECEDING)
