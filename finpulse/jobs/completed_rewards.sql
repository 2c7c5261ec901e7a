-- Distinct completed March 2022 postings at the newest undeleted version.
WITH v AS (
  SELECT r.* FROM rewards_ledger r
  WHERE r.rwd_txn_id IS NOT NULL
    AND r.updated_ts = (SELECT max(x.updated_ts) FROM rewards_ledger x
                        WHERE x.rwd_txn_id = r.rwd_txn_id AND x.is_deleted = false)
)
SELECT DISTINCT user_id, CAST(txn_ts AS DATE) AS txn_date, txn_id, instrument, action, txn_type, txn_amount
FROM v
WHERE txn_status = 'completed' AND CAST(txn_ts AS DATE) BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'
