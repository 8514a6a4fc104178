WITH master_rows AS (
    SELECT 'bank_cards' AS table_name, card_num AS key_value, to_json(c) AS content,
           NOT EXISTS (FROM bank_accounts a WHERE a.account = c.account) AS is_orphan
    FROM bank_cards c
    UNION ALL
    SELECT 'bank_accounts', account, to_json(a),
           NOT EXISTS (FROM bank_clients WHERE client_id = a.client)
    FROM bank_accounts a
    UNION ALL
    SELECT 'bank_clients', client_id, to_json(p), false FROM bank_clients p
)
SELECT table_name, key_value,
       CASE
           WHEN key_value IS NULL THEN 'null_key'
           WHEN count(DISTINCT content) = 1 THEN 'exact_copies'
           ELSE 'conflicting_rows'
       END AS issue,
       count(*) AS row_count
FROM master_rows
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT table_name, key_value, 'no_parent', count(*)
FROM master_rows
WHERE is_orphan AND key_value IS NOT NULL
GROUP BY table_name, key_value
