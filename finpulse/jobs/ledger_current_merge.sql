-- Final merged table: newest version rows per reconciliation id (correlated max), ties and repeats kept.
WITH cur AS (
  SELECT l.* FROM ledger l
  WHERE l.reconciliation_id IS NOT NULL
    AND l.updated_at = (SELECT max(x.updated_at) FROM ledger x WHERE x.reconciliation_id = l.reconciliation_id)
)
SELECT reconciliation_id, updated_at, customer_id, transaction_amount, transaction_type, transaction_channel,
       reconciliation_status
FROM cur
