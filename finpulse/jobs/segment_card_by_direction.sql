-- Card activity per segment and direction: three-level aggregation over tagged detail rows.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01'),
uc AS (SELECT user_id, sum(month_net_clv) AS clv FROM w GROUP BY user_id),
seg AS (
  SELECT user_id, 'LT100' AS segment, clv FROM uc WHERE clv <= 100
  UNION ALL
  SELECT user_id, 'GT100' AS segment, clv FROM uc WHERE clv >= 100
),
elig_flag AS (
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
detail AS (
  SELECT user_id, reconciliation_id, txn_date, transaction_channel, transaction_type, debit_card_txn_type,
         debit_card_txn_scope, sum(transaction_amount) AS amount
  FROM elig
  WHERE transaction_channel IS NOT NULL AND txn_date BETWEEN DATE '2021-08-01' AND DATE '2022-05-31'
  GROUP BY ALL
),
tagged AS (SELECT DISTINCT s.segment, d.* FROM detail d JOIN seg s ON d.user_id = s.user_id),
l1 AS (SELECT segment, CAST(date_trunc('month', txn_date) AS DATE) AS txn_mo, user_id, transaction_type,
              debit_card_txn_type, debit_card_txn_scope, count(DISTINCT reconciliation_id) AS txn_count,
              sum(amount) AS txn_amount
       FROM tagged WHERE transaction_channel = 'DEBIT_CARD' GROUP BY ALL),
l2 AS (SELECT segment, user_id, transaction_type, count(DISTINCT txn_mo) AS txn_mo_count, sum(txn_count) AS txn_count,
              sum(txn_amount) AS txn_amount FROM l1 GROUP BY ALL)
SELECT segment, transaction_type, count(DISTINCT user_id) AS user_count, sum(txn_mo_count) AS txn_mo_count,
       sum(txn_count) AS txn_count, sum(txn_amount) AS txn_amount
FROM l2 GROUP BY ALL
