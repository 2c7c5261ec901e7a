-- Distinct deposits at the newest settled, external, clean version.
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
sf AS (
  SELECT l.*, (payments_log_payer_particulars IS NULL
               OR (payments_log_payer_particulars <> 'App Rewards'
                   AND lower(payments_log_payer_particulars) NOT LIKE '%transfer%pot%'
                   AND lower(payments_log_payer_particulars) NOT LIKE '%withdraw%pot%'))
              AND reconciliation_status IN ('RECONCILIATION_SUCCESSFUL', 'RECONCILIATION_CBS_INITIATED')
              AND lower(cbs_log_payee_particulars) NOT LIKE '%withdraw%from%'
              AND lower(cbs_log_payer_particulars) NOT LIKE '%transfer%to%' AS sok
  FROM ledger l
)
SELECT count(DISTINCT CASE WHEN transaction_type = 'DEPOSIT' THEN reconciliation_id END) AS deposits
FROM sf s
WHERE s.reconciliation_id IS NOT NULL
  AND s.updated_at = (SELECT max(x.updated_at) FROM sf x WHERE x.reconciliation_id = s.reconciliation_id AND x.sok)
