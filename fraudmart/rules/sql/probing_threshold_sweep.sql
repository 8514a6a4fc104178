SELECT s.chain_length, limit_seconds, count(transaction_id) AS hit_count,
       count(DISTINCT card_num) AS card_count,
       coalesce(sum(final_amount), 0)::DECIMAL(28, 2) AS hit_amount
FROM (
    SELECT chain_length, unnest([60, 300, 600, 1200, 3600]) AS limit_seconds
    FROM (SELECT unnest([2, 3, 4, 5, 6]) AS chain_length)
) s
LEFT JOIN {all_chains} c
    ON c.chain_length = s.chain_length AND event_dt <= started_at + to_seconds(limit_seconds)
GROUP BY ALL
