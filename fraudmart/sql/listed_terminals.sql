-- The snapshot rows that count, with the number of their snapshot.
SELECT *, dense_rank() OVER (ORDER BY batch_date) AS step
FROM terminal_snapshots
QUALIFY terminal_id IS NOT NULL
    AND row_number() OVER (PARTITION BY batch_date, terminal_id ORDER BY row_id) = 1
