-- Five sources per customer and month.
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
cur AS (
  SELECT l.* FROM ledger l
  WHERE l.reconciliation_id IS NOT NULL
    AND l.updated_at = (SELECT max(x.updated_at) FROM ledger x WHERE x.reconciliation_id = l.reconciliation_id)
),
classified AS (
  SELECT reconciliation_id, customer_id,
         CAST(date_trunc('month', coalesce(cbs_transaction_datetime, payment_transaction_datetime)) AS DATE) AS month_date,
         transaction_amount,
         CASE WHEN cbs_log_payee_particulars LIKE '%TO ATM%' THEN 'ATM'
              WHEN cbs_log_payee_particulars LIKE '%TO ECM%' THEN 'ECM'
              WHEN cbs_log_payee_particulars LIKE '%POS/%' THEN 'POS'
              ELSE 'NA' END AS card_use,
         CASE WHEN lower(coalesce(debit_card_txn_type, cbs_log_payee_particulars)) LIKE '%atm%' THEN 'ATM' ELSE 'Non_ATM' END AS card_type,
         coalesce(debit_card_txn_scope,
                  CASE WHEN transactionparticulars2 LIKE '%/IN' THEN 'DOMESTIC'
                       WHEN transactionparticulars2 IS NOT NULL THEN 'INTERNATIONAL' END) AS card_scope
  FROM cur
  WHERE transaction_type = 'WITHDRAWAL'
    AND ((reconciliation_status = 'RECONCILIATION_SUCCESSFUL' AND transaction_channel = 'DEBIT_CARD')
      OR (reconciliation_status = 'RECONCILIATION_CBS_INITIATED'
          AND (cbs_log_payee_particulars LIKE '%TO ATM%' OR cbs_log_payee_particulars LIKE '%TO ECM%'
               OR cbs_log_payee_particulars LIKE '%POS/%')))
),
rated AS (
  SELECT *,
         CASE WHEN card_type = 'Non_ATM' AND card_scope = 'DOMESTIC' THEN transaction_amount * 0.0037
              WHEN card_type = 'Non_ATM' AND card_scope = 'INTERNATIONAL' THEN transaction_amount * 0.0146 END AS revenue,
         CASE WHEN card_type = 'Non_ATM' AND card_scope = 'DOMESTIC' THEN transaction_amount * 0.0011
              WHEN card_type = 'Non_ATM' AND card_scope = 'INTERNATIONAL' THEN transaction_amount * 0.038
              WHEN card_type = 'ATM' AND card_scope = 'DOMESTIC' THEN transaction_amount * 0.0009
              WHEN card_type = 'ATM' AND card_scope = 'INTERNATIONAL' THEN transaction_amount * 0.0145 END AS expense
  FROM classified
),
priced AS (
  SELECT *, CASE WHEN revenue IS NULL THEN -expense ELSE revenue - expense END AS gross_profit FROM rated
),
f AS (SELECT user_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, count(DISTINCT reconciliation_id) AS txn_count FROM elig GROUP BY ALL),
p AS (SELECT customer_id AS user_id, month_date AS month, sum(gross_profit) AS card_gross_profit FROM priced GROUP BY ALL),
r AS (SELECT user_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
             sum(coalesce(upi_jewels, 0) + coalesce(dc_jewels, 0) + coalesce(nujo_jewels, 0) + coalesce(activation_jewels, 0)
                 + coalesce(referral_jewels, 0) + coalesce(merchant_jewels, 0) + coalesce(sc_jewels, 0)) AS reward_points
      FROM user_rewards GROUP BY ALL),
b AS (SELECT DISTINCT ON (user_id, date_trunc('month', update_date)) user_id, CAST(date_trunc('month', update_date) AS DATE) AS month,
             balance AS closing_balance
      FROM eod_balance ORDER BY user_id, date_trunc('month', update_date), update_date DESC, balance DESC NULLS LAST),
v AS (SELECT user_id, ltv_month AS month, max(month_net_clv) AS month_net_clv FROM ltv_monthly GROUP BY ALL)
SELECT user_id, month, coalesce(txn_count, 0) AS txn_count, card_gross_profit, reward_points, closing_balance, month_net_clv
FROM f FULL JOIN p USING (user_id, month) FULL JOIN r USING (user_id, month) FULL JOIN b USING (user_id, month) FULL JOIN v USING (user_id, month)
WHERE user_id IS NOT NULL AND month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01'
