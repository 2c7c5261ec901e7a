-- Long activity matrix: every user with a fact x 15 metrics x 13 months, distinct transactions per cell.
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
),
users AS (SELECT DISTINCT user_id FROM facts WHERE user_id IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2021-06-01', DATE '2022-07-01', INTERVAL 1 MONTH) t(m)),
metrics AS (SELECT unnest(['txns', 'off_app_deposit', 'off_app_deposit_ex_interest', 'off_app_withdrawal', 'add_money', 'transfer_deposit', 'upi_deposit', 'interest_credit', 'atm', 'pos', 'ecom', 'transfer_withdrawal', 'upi_withdrawal', 'off_app', 'in_app']) AS metric),
hits AS (
  SELECT user_id, 'txns' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE TRUE
  UNION ALL
  SELECT user_id, 'off_app_deposit' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE transaction_type = 'DEPOSIT' AND transaction_channel IS NULL
  UNION ALL
  SELECT user_id, 'off_app_deposit_ex_interest' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND (bank_transfer_type IS NULL OR bank_transfer_type <> 'SB_INTEREST')
  UNION ALL
  SELECT user_id, 'off_app_withdrawal' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE transaction_type = 'WITHDRAWAL' AND transaction_channel IS NULL
  UNION ALL
  SELECT user_id, 'add_money' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE transaction_type = 'DEPOSIT' AND transaction_channel = 'ADD_MONEY'
  UNION ALL
  SELECT user_id, 'transfer_deposit' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE transaction_type = 'DEPOSIT' AND transaction_channel = 'BANK_TRANSFER'
  UNION ALL
  SELECT user_id, 'upi_deposit' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE transaction_type = 'DEPOSIT' AND transaction_channel = 'UPI'
  UNION ALL
  SELECT user_id, 'interest_credit' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND bank_transfer_type = 'SB_INTEREST'
  UNION ALL
  SELECT user_id, 'atm' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ATM_WITH'
  UNION ALL
  SELECT user_id, 'pos' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type IN ('POS', 'CONTACTLESS_POS')
  UNION ALL
  SELECT user_id, 'ecom' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ECOM'
  UNION ALL
  SELECT user_id, 'transfer_withdrawal' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE transaction_type = 'WITHDRAWAL' AND transaction_channel IN ('BANK_TRANSFER', 'MANDATE')
  UNION ALL
  SELECT user_id, 'upi_withdrawal' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE transaction_type = 'WITHDRAWAL' AND transaction_channel = 'UPI'
  UNION ALL
  SELECT user_id, 'off_app' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE transaction_channel IS NULL
  UNION ALL
  SELECT user_id, 'in_app' AS metric, CAST(date_trunc('month', txn_date) AS DATE) AS month, reconciliation_id FROM facts WHERE transaction_channel IS NOT NULL
),
counts AS (SELECT user_id, metric, month, count(DISTINCT reconciliation_id) AS n FROM hits GROUP BY ALL)
SELECT u.user_id, k.metric, m.month, coalesce(c.n, 0) AS txn_count
FROM users u, metrics k, months m
LEFT JOIN counts c ON c.user_id = u.user_id AND c.metric = k.metric AND c.month = m.month
