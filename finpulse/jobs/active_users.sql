-- Home viewers united with strictly eligible transactors of the window.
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
strict_flag AS (
  SELECT l.*, ok AND lower(cbs_log_payee_particulars) NOT LIKE '%withdraw%from%'
                 AND lower(cbs_log_payer_particulars) NOT LIKE '%transfer%to%' AS sok
  FROM elig_flag l
),
chosen AS (
  SELECT s.* FROM strict_flag s
  WHERE s.reconciliation_id IS NOT NULL
    AND s.updated_at = (SELECT max(x.updated_at) FROM strict_flag x WHERE x.reconciliation_id = s.reconciliation_id AND x.sok)
)
SELECT DISTINCT CASE WHEN json_valid(context.traits) THEN json_extract_string(context.traits, '$.userId') END AS user_id FROM app_events
  WHERE name = 'Home' AND TRY_CAST(dt AS BIGINT) IS NOT NULL
    AND CAST(to_timestamp(TRY_CAST(dt AS BIGINT) // 1000) AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2022-05-16' AND DATE '2022-06-15'
UNION
SELECT DISTINCT customer_id AS user_id FROM chosen
WHERE CAST(coalesce(cbs_transaction_datetime, payment_transaction_datetime) AS DATE) BETWEEN DATE '2022-05-16' AND DATE '2022-06-15'
