SELECT * FROM {all_chains}
WHERE chain_length >= 4 AND event_dt <= started_at + INTERVAL 20 MINUTES
QUALIFY chain_length = max(chain_length) OVER (PARTITION BY transaction_id)
