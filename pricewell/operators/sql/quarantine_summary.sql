-- Quarantined rows of every load under every table and rule found, zeros included.
WITH loads AS (SELECT load_id FROM wh_load_runs UNION SELECT load_id FROM wh_quarantine),
rules AS (SELECT DISTINCT table_name, rule FROM wh_quarantine),
counted AS (
  SELECT l.load_id, r.table_name, r.rule, count(q.quarantine_id) AS quarantined_rows
  FROM loads l CROSS JOIN rules r LEFT JOIN wh_quarantine q
    ON q.load_id IS NOT DISTINCT FROM l.load_id AND q.table_name = r.table_name AND q.rule = r.rule
  GROUP BY ALL
)
SELECT c.load_id, c.table_name, c.rule, h.started_at, h.status, h.rows_checked, c.quarantined_rows,
  c.quarantined_rows / nullif(h.rows_checked, 0)::DOUBLE AS quarantined_share
FROM counted c LEFT JOIN wh_load_runs h ON h.load_id = c.load_id
