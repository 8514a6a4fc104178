-- Every success with each chain that ends in it, grown backwards one decline at a time.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY card_num, day ORDER BY transaction_date, transaction_id
    ) AS place
    FROM dated
),
chains AS (
    SELECT transaction_id, card_num, day, place, transaction_date AS started_at,
           transaction_date AS event_dt, 1::BIGINT AS chain_length,
           amount AS first_amount, amount AS final_amount
    FROM numbered WHERE oper_result = 'SUCCESS'
    UNION ALL
    SELECT c.transaction_id, c.card_num, c.day, p.place, p.transaction_date,
           event_dt, chain_length + 1, p.amount, final_amount
    FROM chains c
    JOIN numbered p ON p.card_num = c.card_num AND p.day = c.day AND p.place = c.place - 1
    WHERE p.oper_result = 'REJECT' AND p.amount > first_amount
)
SELECT * EXCLUDE (day, place) FROM chains
