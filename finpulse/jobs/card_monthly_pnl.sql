-- Monthly card revenue, gross profit and expense for months 2021-08-15..2022-05-31.
WITH cur AS (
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
)
SELECT month_date, round(sum(revenue), 0) AS revenue, round(sum(gross_profit), 0) AS gross_profit,
       round(sum(expense), 0) AS expense
FROM priced
WHERE month_date BETWEEN DATE '2021-08-15' AND DATE '2022-05-31'
GROUP BY month_date
