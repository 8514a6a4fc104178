SELECT *, if(terminal_id IS NULL, 'null_id', 'repeat_in_batch') AS reason
FROM terminal_snapshots ANTI JOIN {listed_terminals} USING (row_id)
