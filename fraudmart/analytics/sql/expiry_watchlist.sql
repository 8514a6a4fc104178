WITH today AS (SELECT max(batch_date) FROM transaction_feed),
recent AS (
    SELECT * FROM dated JOIN {owners} USING (card_num) WHERE (FROM today) - day BETWEEN 0 AND 6
),
documents AS (
    SELECT client_id, 'passport' AS kind, passport_num AS document, passport_valid_to AS expires_on,
           (SELECT count(DISTINCT transaction_id) FROM recent r WHERE r.client_id = c.client_id)
               AS n
    FROM bank_clients c
    UNION
    SELECT client, 'account', account, valid_to,
           (SELECT count(DISTINCT transaction_id) FROM recent r WHERE r.account = a.account)
    FROM bank_accounts a
)
SELECT client_id, kind, document, expires_on, (expires_on - (FROM today))::INT AS days_left,
       n AS recent_count
FROM documents
WHERE client_id IN (SELECT client_id FROM bank_clients)
  AND document IS NOT NULL
  AND expires_on - (FROM today) BETWEEN 1 AND 30
