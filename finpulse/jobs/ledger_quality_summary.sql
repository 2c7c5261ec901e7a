-- Row, NULL, repeat and tie counts of the raw ledger.
WITH d AS (SELECT DISTINCT * FROM ledger),
mx AS (SELECT reconciliation_id, max(updated_at) AS mv FROM ledger WHERE reconciliation_id IS NOT NULL GROUP BY 1),
tied AS (
  SELECT count(*) AS tied_ids FROM (
    SELECT d.reconciliation_id FROM d JOIN mx ON d.reconciliation_id = mx.reconciliation_id AND d.updated_at = mx.mv
    GROUP BY 1 HAVING count(*) >= 2)
)
SELECT (SELECT count(*) FROM ledger) AS total_rows,
       (SELECT count(*) FROM ledger WHERE reconciliation_id IS NULL) AS null_id_rows,
       (SELECT count(*) FROM ledger WHERE updated_at IS NULL) AS null_version_rows,
       (SELECT count(*) FROM ledger) - (SELECT count(*) FROM d) AS repeated_rows,
       (SELECT count(DISTINCT reconciliation_id) FROM ledger) AS ids,
       (SELECT tied_ids FROM tied) AS tied_ids,
       (SELECT count(*) FROM ledger WHERE customer_id IS NULL) AS null_customer_rows
