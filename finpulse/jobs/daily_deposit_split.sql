-- Off-app vs in-app deposits on the first ten transaction dates from 2022-05-15.
WITH elig_flag AS (
  SELECT l.*,
         (payments_log_payer_particulars IS NULL
          OR (payments_log_payer_particulars <> 'App Rewards'
              AND lower(payments_log_payer_particulars) NOT LIKE '%transfer%pot%'
              AND lower(payments_log_payer_particulars) NOT LIKE '%withdraw%pot%'))
         AND (reconciliation_status IN ('RECONCILIATION_SUCCESSFUL', 'RECONCILIATION_CBS_INITIATED')
              OR (account_id LIKE '%XX%' AND reconciliation_status = 'RECONCILIATION_APP_SUCCESS')) AS ok
  FROM ledger l
),
elig AS (
  SELECT e.*, e.customer_id AS user_id,
         CAST(coalesce(e.cbs_transaction_datetime, e.payment_transaction_datetime) AS DATE) AS txn_date
  FROM elig_flag e
  WHERE e.reconciliation_id IS NOT NULL
    AND e.updated_at = (SELECT max(x.updated_at) FROM elig_flag x
                        WHERE x.reconciliation_id = e.reconciliation_id AND x.ok)
),
days AS (SELECT DISTINCT txn_date FROM elig WHERE txn_date >= DATE '2022-05-15' ORDER BY txn_date LIMIT 10)
SELECT d.txn_date,
       count(DISTINCT CASE WHEN e.transaction_type = 'DEPOSIT' AND e.transaction_channel IS NULL
                            AND e.cbs_log_payer_particulars IS NOT NULL
                            AND lower(e.cbs_log_payer_particulars) NOT LIKE '%refund%' THEN e.reconciliation_id END) AS off_app_dep,
       count(DISTINCT CASE WHEN e.transaction_type = 'DEPOSIT' AND e.transaction_channel IS NOT NULL
                           THEN e.reconciliation_id END) AS in_app_dep
FROM days d JOIN elig e ON e.txn_date = d.txn_date
GROUP BY d.txn_date
