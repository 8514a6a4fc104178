-- Every key of the cycle's four tables, with its rows as a sorted list of texts.
SELECT table_name, key_value, list_sort(list(content)) AS contents
FROM (
    SELECT 'dwh_fact_transactions', transaction_id, t::VARCHAR FROM {transaction_fact_append} t
    UNION ALL
    SELECT 'dwh_fact_passport_blacklist', passport_num, b::VARCHAR FROM {blacklist_upsert} b
    UNION ALL
    SELECT 'dwh_dim_terminals_hist', terminal_id, h::VARCHAR FROM {terminal_history} h
    UNION ALL
    SELECT 'rep_fraud', report_dt::VARCHAR, r::VARCHAR FROM {daily_load_and_report} r
) stored(table_name, key_value, content)
GROUP BY ALL
