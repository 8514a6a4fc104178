WITH steps AS (
    SELECT *, card_num AS scope FROM {on_time_rows}
    WHERE card_num IS NOT NULL AND transaction_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY card_num, transaction_date, transaction_id)
)
SELECT card_num, transaction_id, transaction_date AS event_dt, started_at, first_amount,
       amount AS final_amount
FROM {chain_ends}
