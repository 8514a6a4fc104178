-- The versions in `held`, each described by the last snapshot that held it.
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
       (next_date IS NOT NULL AND lead(step) OVER by_step IS DISTINCT FROM step + 1)::INT
           AS deleted_flg,
       since || ' 00:00:00' AS effective_from,
       coalesce(next_date - 1, DATE '2999-12-31') || ' 23:59:59' AS effective_to
FROM held
WINDOW by_step AS (PARTITION BY terminal_id ORDER BY step)
QUALIFY lead(since) OVER by_step IS DISTINCT FROM since
