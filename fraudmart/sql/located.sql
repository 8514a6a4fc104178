-- The dated transactions with their terminal as it was held that day, if it was.
SELECT t.*, h.terminal_id IS NOT NULL AS is_listed, h.terminal_type, h.terminal_city
FROM dated t
LEFT JOIN {held_terminals} h
    ON h.terminal_id = t.terminal
    AND h.batch_date <= t.day AND t.day < coalesce(h.next_date, DATE '3000-01-01')
