-- First ten (status, payer narration) of UPI deposits mentioning a reversal or refund.
WITH a AS (
  SELECT l.*, (payments_log_payer_particulars IS NULL
               OR (payments_log_payer_particulars <> 'App Rewards'
                   AND lower(payments_log_payer_particulars) NOT LIKE '%transfer%pot%'
                   AND lower(payments_log_payer_particulars) NOT LIKE '%withdraw%pot%')) AS ok
  FROM ledger l
),
chosen AS (
  SELECT * FROM a WHERE reconciliation_id IS NOT NULL
    AND updated_at = (SELECT max(x.updated_at) FROM a x WHERE x.reconciliation_id = a.reconciliation_id AND x.ok)
)
SELECT DISTINCT reconciliation_status, cbs_log_payer_particulars FROM chosen
WHERE transaction_type = 'DEPOSIT' AND transaction_channel = 'UPI'
  AND (lower(cbs_log_payer_particulars) LIKE '%reversal%' OR lower(cbs_log_payer_particulars) LIKE '%refund%')
ORDER BY reconciliation_status ASC NULLS LAST, cbs_log_payer_particulars ASC NULLS LAST
LIMIT 10
