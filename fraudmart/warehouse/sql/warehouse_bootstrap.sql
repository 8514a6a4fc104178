SELECT 'bank_cards' AS table_name, count(*) AS row_count, count(DISTINCT card_num) AS distinct_keys
FROM bank_cards
UNION ALL
SELECT 'bank_accounts', count(*), count(DISTINCT account) FROM bank_accounts
UNION ALL
SELECT 'bank_clients', count(*), count(DISTINCT client_id) FROM bank_clients
UNION ALL
SELECT unnest([
    'dwh_fact_transactions', 'dwh_fact_passport_blacklist', 'dwh_dim_terminals_hist', 'rep_fraud'
]), 0, 0
