SELECT terminal_id, terminal_type, terminal_city, terminal_address
FROM {held_terminals}
WHERE next_date IS NULL
