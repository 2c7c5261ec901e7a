-- Sizes of the value window and the transaction detail, a month earlier and now.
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
detail AS (
  SELECT txn_date, count(*) AS n
  FROM (SELECT DISTINCT user_id, reconciliation_id, txn_date, transaction_channel, transaction_type, debit_card_txn_type,
               debit_card_txn_scope
        FROM elig WHERE transaction_channel IS NOT NULL)
  GROUP BY txn_date
)
SELECT 'rolling_ltv_window' AS table_name,
       count(*) FILTER (WHERE ltv_month BETWEEN DATE '2021-07-01' AND DATE '2022-04-01') AS rows_before,
       false AS open_after_drop,
       count(*) FILTER (WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01') AS rows_after
FROM ltv_monthly
UNION ALL
SELECT 'rolling_transaction_detail',
       coalesce(sum(n) FILTER (WHERE txn_date BETWEEN DATE '2021-07-01' AND DATE '2022-04-30'), 0),
       false,
       coalesce(sum(n) FILTER (WHERE txn_date BETWEEN DATE '2021-08-01' AND DATE '2022-05-31'), 0)
FROM detail
