-- Deposits through add-money, bank transfer, UPI or empty channel on the latest ten dates.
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
facts AS (
  SELECT DISTINCT reconciliation_id, user_id, txn_date, transaction_amount, transaction_type, transaction_channel,
         reconciliation_status, cbs_log_payer_particulars, debit_card_txn_type, bank_transfer_type, upi_mcc_code,
         payments_record_status
  FROM elig
)
SELECT txn_date, count(DISTINCT reconciliation_id) AS deposits FROM facts
WHERE transaction_type = 'DEPOSIT' AND transaction_channel IN ('ADD_MONEY', 'BANK_TRANSFER', 'UPI', '') AND txn_date IS NOT NULL
GROUP BY txn_date ORDER BY txn_date DESC LIMIT 10
