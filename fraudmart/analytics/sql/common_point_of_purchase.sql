WITH cards AS (
    SELECT card_num, min(transaction_date) FILTER (is_fraud) AS fraud_time
    FROM dated LEFT JOIN {verdicts} USING (transaction_id)
    WHERE card_num IS NOT NULL
    GROUP BY card_num
)
SELECT terminal,
       count(DISTINCT card_num) FILTER (
           transaction_date < fraud_time AND fraud_time <= transaction_date + INTERVAL 96 HOURS
       ) AS exposed_cards,
       count(DISTINCT card_num) AS all_cards,
       exposed_cards / all_cards / (SELECT count(fraud_time) / count(*) FROM cards) AS lift
FROM dated JOIN cards USING (card_num)
WHERE terminal IS NOT NULL
GROUP BY terminal
HAVING exposed_cards >= 2
