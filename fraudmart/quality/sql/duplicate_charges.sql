SELECT transaction_id, card_num, terminal, oper_type, amount, transaction_date,
       lag(transaction_id) OVER w AS repeats_id, lag(transaction_date) OVER w AS repeats_time,
       terminal_type, (card_num IN (SELECT card_num FROM {owners})) IS TRUE AS has_owner
FROM {located}
WHERE oper_result = 'SUCCESS' AND amount > 0
  AND card_num IS NOT NULL AND terminal IS NOT NULL AND oper_type IS NOT NULL
WINDOW w AS (
    PARTITION BY card_num, terminal, oper_type, amount ORDER BY transaction_date, transaction_id
)
QUALIFY transaction_date <= repeats_time + INTERVAL 5 MINUTES
