SELECT h.*, if(effective_from::DATE = batch_date, 'opened_', 'closed_') || change_type AS action
FROM {terminal_history} h JOIN {terminal_snapshot_diff} USING (terminal_id)
WHERE batch_date = (SELECT max(batch_date) FROM terminal_snapshots)
  AND batch_date IN (effective_from::DATE, effective_to::DATE + 1)
