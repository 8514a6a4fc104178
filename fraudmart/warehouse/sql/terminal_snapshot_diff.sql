WITH held AS {held_terminals}
SELECT coalesce(n.batch_date, o.next_date) AS batch_date,
       coalesce(n.terminal_id, o.terminal_id) AS terminal_id,
       CASE WHEN o.step IS NULL THEN 'new' WHEN n.step IS NULL THEN 'deleted' ELSE 'changed' END
           AS change_type,
       o.terminal_type AS old_type, o.terminal_city AS old_city, o.terminal_address AS old_address,
       n.terminal_type AS new_type, n.terminal_city AS new_city, n.terminal_address AS new_address
FROM (SELECT * FROM held WHERE next_date IS NOT NULL) o
FULL JOIN held n ON n.terminal_id = o.terminal_id AND n.step = o.step + 1
WHERE o.since IS DISTINCT FROM n.since
