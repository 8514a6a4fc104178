-- The list of terminals after each snapshot, found by applying the snapshots one at a time.
WITH RECURSIVE listed AS MATERIALIZED (
    SELECT step, terminal_id,
           struct_pack(terminal_type, terminal_city, terminal_address, since := batch_date) AS v
    FROM {listed_terminals}
),
held AS (
    SELECT * FROM listed l
    WHERE NOT EXISTS (FROM listed p WHERE p.terminal_id = l.terminal_id AND p.step = l.step - 1)
    UNION ALL
    SELECT l.step, l.terminal_id,
           if(l.v.terminal_type <> h.v.terminal_type OR l.v.terminal_city <> h.v.terminal_city
              OR l.v.terminal_address <> h.v.terminal_address, l.v, h.v)
    FROM held h JOIN listed l ON l.terminal_id = h.terminal_id AND l.step = h.step + 1
)
SELECT step, batch_date, next_date, terminal_id, unnest(v)
FROM held JOIN {snapshot_days} USING (step)
