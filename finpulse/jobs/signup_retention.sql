-- Retention of every signup month.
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
signups AS (SELECT prospective_user_id AS user_id, CAST(date_trunc('month', min(user_saving_account_created_date)) AS DATE) AS cohort_month
            FROM onboarding WHERE prospective_user_id IS NOT NULL GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(DATE '2021-06-01', DATE '2022-06-01', INTERVAL 1 MONTH)) AS DATE) AS activity_month),
active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', txn_date) AS DATE) AS activity_month FROM elig)
SELECT cohort_month, m.activity_month, date_diff('month', cohort_month, m.activity_month) AS months_since,
       count(*) AS cohort_users, count(a.user_id) AS active_users, count(a.user_id) / count(*) AS retention
FROM signups s JOIN months m ON m.activity_month >= s.cohort_month
LEFT JOIN active a ON a.user_id = s.user_id AND a.activity_month = m.activity_month
GROUP BY cohort_month, m.activity_month
