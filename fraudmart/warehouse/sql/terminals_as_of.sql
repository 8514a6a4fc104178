SELECT as_of, terminal_id, terminal_type, terminal_city, terminal_address, since AS valid_since
FROM (
    SELECT unnest([max(batch_date), max(batch_date) - 7]) + TIME '12:00' AS as_of
    FROM terminal_snapshots
)
JOIN {held_terminals} ON batch_date <= as_of AND as_of < coalesce(next_date, DATE '3000-01-01')
