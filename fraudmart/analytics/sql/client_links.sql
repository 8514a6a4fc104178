WITH held AS (
    SELECT client_id, 'passport' AS kind, passport_num AS value FROM bank_clients
    UNION SELECT client_id, 'phone', phone FROM bank_clients
    UNION SELECT client_id, 'account', account
    FROM bank_accounts JOIN bank_clients ON client = client_id
)
SELECT DISTINCT a.client_id, b.client_id AS linked_id
FROM held a JOIN held b USING (kind, value)
WHERE value <> '' AND a.client_id <> b.client_id
