WITH own AS (SELECT DISTINCT client_id, t.* FROM {located} t JOIN {owners} USING (card_num)),
homes AS (
    SELECT client_id, terminal_city AS home_city FROM own
    WHERE terminal_city IS NOT NULL
    GROUP BY client_id, terminal_city
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, terminal_city) = 1
),
holdings AS (
    SELECT client_id, count(DISTINCT account) AS account_count,
           count(DISTINCT card_num) AS card_count
    FROM bank_clients LEFT JOIN bank_accounts ON client = client_id
    LEFT JOIN bank_cards USING (account)
    WHERE client_id IS NOT NULL
    GROUP BY client_id
)
SELECT client_id, account_count, card_count, count(transaction_id) AS transaction_count,
       count(*) FILTER (oper_result = 'REJECT') AS reject_count,
       count(DISTINCT terminal_city) AS city_count,
       coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amount,
       max(transaction_date) AS last_time, home_city
FROM holdings LEFT JOIN own USING (client_id) LEFT JOIN homes USING (client_id)
GROUP BY ALL
