-- Eligible amounts grouped by derived card type and scope, 2021-08..2022-05.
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
c AS (
  SELECT *, CASE WHEN lower(coalesce(debit_card_txn_type, cbs_log_payee_particulars)) LIKE '%atm%' THEN 'ATM' ELSE 'Non_ATM' END AS card_type,
         coalesce(debit_card_txn_scope, CASE WHEN transactionparticulars2 LIKE '%/IN' THEN 'DOMESTIC'
                                             WHEN transactionparticulars2 IS NOT NULL THEN 'INTERNATIONAL' END) AS card_scope
  FROM elig
  WHERE transaction_channel IS NOT NULL AND txn_date BETWEEN DATE '2021-08-01' AND DATE '2022-05-31'
)
SELECT user_id, reconciliation_id, txn_date, transaction_channel, transaction_type, card_type, card_scope,
       sum(transaction_amount) AS amount
FROM c GROUP BY ALL
