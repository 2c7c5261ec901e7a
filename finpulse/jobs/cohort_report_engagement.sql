-- June 2021 cohort: KYC, floored balance on 2022-06-15, off-/in-app activity, active flag.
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
mx AS (
  SELECT user_id,
         count(DISTINCT CASE WHEN (transaction_channel IS NULL) AND txn_date >= DATE '2021-06-01' AND txn_date < DATE '2021-07-01' THEN reconciliation_id END) AS off_app_2021_06,
         count(DISTINCT CASE WHEN (transaction_channel IS NULL) AND txn_date >= DATE '2021-07-01' AND txn_date < DATE '2021-08-01' THEN reconciliation_id END) AS off_app_2021_07,
         count(DISTINCT CASE WHEN (transaction_channel IS NULL) AND txn_date >= DATE '2021-08-01' AND txn_date < DATE '2021-09-01' THEN reconciliation_id END) AS off_app_2021_08,
         count(DISTINCT CASE WHEN (transaction_channel IS NULL) AND txn_date >= DATE '2021-09-01' AND txn_date < DATE '2021-10-01' THEN reconciliation_id END) AS off_app_2021_09,
         count(DISTINCT CASE WHEN (transaction_channel IS NULL) AND txn_date >= DATE '2021-10-01' AND txn_date < DATE '2021-11-01' THEN reconciliation_id END) AS off_app_2021_10,
         count(DISTINCT CASE WHEN (transaction_channel IS NULL) AND txn_date >= DATE '2021-11-01' AND txn_date < DATE '2021-12-01' THEN reconciliation_id END) AS off_app_2021_11,
         count(DISTINCT CASE WHEN (transaction_channel IS NULL) AND txn_date >= DATE '2021-12-01' AND txn_date < DATE '2022-01-01' THEN reconciliation_id END) AS off_app_2021_12,
         count(DISTINCT CASE WHEN (transaction_channel IS NULL) AND txn_date >= DATE '2022-01-01' AND txn_date < DATE '2022-02-01' THEN reconciliation_id END) AS off_app_2022_01,
         count(DISTINCT CASE WHEN (transaction_channel IS NULL) AND txn_date >= DATE '2022-02-01' AND txn_date < DATE '2022-03-01' THEN reconciliation_id END) AS off_app_2022_02,
         count(DISTINCT CASE WHEN (transaction_channel IS NULL) AND txn_date >= DATE '2022-03-01' AND txn_date < DATE '2022-04-01' THEN reconciliation_id END) AS off_app_2022_03,
         count(DISTINCT CASE WHEN (transaction_channel IS NULL) AND txn_date >= DATE '2022-04-01' AND txn_date < DATE '2022-05-01' THEN reconciliation_id END) AS off_app_2022_04,
         count(DISTINCT CASE WHEN (transaction_channel IS NULL) AND txn_date >= DATE '2022-05-01' AND txn_date < DATE '2022-06-01' THEN reconciliation_id END) AS off_app_2022_05,
         count(DISTINCT CASE WHEN (transaction_channel IS NULL) AND txn_date >= DATE '2022-06-01' AND txn_date < DATE '2022-07-01' THEN reconciliation_id END) AS off_app_2022_06,
         count(DISTINCT CASE WHEN (transaction_channel IS NOT NULL) AND txn_date >= DATE '2021-06-01' AND txn_date < DATE '2021-07-01' THEN reconciliation_id END) AS in_app_2021_06,
         count(DISTINCT CASE WHEN (transaction_channel IS NOT NULL) AND txn_date >= DATE '2021-07-01' AND txn_date < DATE '2021-08-01' THEN reconciliation_id END) AS in_app_2021_07,
         count(DISTINCT CASE WHEN (transaction_channel IS NOT NULL) AND txn_date >= DATE '2021-08-01' AND txn_date < DATE '2021-09-01' THEN reconciliation_id END) AS in_app_2021_08,
         count(DISTINCT CASE WHEN (transaction_channel IS NOT NULL) AND txn_date >= DATE '2021-09-01' AND txn_date < DATE '2021-10-01' THEN reconciliation_id END) AS in_app_2021_09,
         count(DISTINCT CASE WHEN (transaction_channel IS NOT NULL) AND txn_date >= DATE '2021-10-01' AND txn_date < DATE '2021-11-01' THEN reconciliation_id END) AS in_app_2021_10,
         count(DISTINCT CASE WHEN (transaction_channel IS NOT NULL) AND txn_date >= DATE '2021-11-01' AND txn_date < DATE '2021-12-01' THEN reconciliation_id END) AS in_app_2021_11,
         count(DISTINCT CASE WHEN (transaction_channel IS NOT NULL) AND txn_date >= DATE '2021-12-01' AND txn_date < DATE '2022-01-01' THEN reconciliation_id END) AS in_app_2021_12,
         count(DISTINCT CASE WHEN (transaction_channel IS NOT NULL) AND txn_date >= DATE '2022-01-01' AND txn_date < DATE '2022-02-01' THEN reconciliation_id END) AS in_app_2022_01,
         count(DISTINCT CASE WHEN (transaction_channel IS NOT NULL) AND txn_date >= DATE '2022-02-01' AND txn_date < DATE '2022-03-01' THEN reconciliation_id END) AS in_app_2022_02,
         count(DISTINCT CASE WHEN (transaction_channel IS NOT NULL) AND txn_date >= DATE '2022-03-01' AND txn_date < DATE '2022-04-01' THEN reconciliation_id END) AS in_app_2022_03,
         count(DISTINCT CASE WHEN (transaction_channel IS NOT NULL) AND txn_date >= DATE '2022-04-01' AND txn_date < DATE '2022-05-01' THEN reconciliation_id END) AS in_app_2022_04,
         count(DISTINCT CASE WHEN (transaction_channel IS NOT NULL) AND txn_date >= DATE '2022-05-01' AND txn_date < DATE '2022-06-01' THEN reconciliation_id END) AS in_app_2022_05,
         count(DISTINCT CASE WHEN (transaction_channel IS NOT NULL) AND txn_date >= DATE '2022-06-01' AND txn_date < DATE '2022-07-01' THEN reconciliation_id END) AS in_app_2022_06
  FROM facts WHERE user_id IS NOT NULL GROUP BY user_id
),
cohort AS (
  SELECT prospective_user_id AS user_id, min(CAST(user_saving_account_created_date AS DATE)) AS d
  FROM onboarding WHERE user_saving_account_created_date IS NOT NULL GROUP BY 1
  HAVING min(CAST(user_saving_account_created_date AS DATE)) BETWEEN DATE '2021-06-01' AND DATE '2021-06-30'
),
kyc AS (
  SELECT DISTINCT prospective_user_id AS user_id, 'FKYC' AS kyc_flag,
         CASE WHEN date_sub('minute', user_saving_account_created_date, full_kyc_completion_date) < 30 THEN 'ETB' ELSE 'VKYC' END AS kyc_mode
  FROM onboarding
  WHERE user_saving_account_type = 'full' AND user_saving_account_created_date IS NOT NULL AND full_kyc_completion_date IS NOT NULL
),
pick AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY user_id, account_id, update_date
                                   ORDER BY cbs_txn_date DESC NULLS LAST, current_balance DESC NULLS LAST) AS rn
    FROM account_balance a WHERE update_date = DATE '2022-06-15') WHERE rn = 1
),
bal AS (SELECT user_id, update_date, sum(current_balance) AS raw_balance,
               CASE WHEN sum(current_balance) < 0 THEN 0 ELSE sum(current_balance) END AS floored
        FROM pick GROUP BY 1, 2),
viewers AS (
  SELECT DISTINCT CASE WHEN json_valid(context.traits) THEN json_extract_string(context.traits, '$.userId') END AS user_id FROM app_events
  WHERE name = 'Home' AND TRY_CAST(dt AS BIGINT) IS NOT NULL
    AND CAST(to_timestamp(TRY_CAST(dt AS BIGINT) // 1000) AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2022-05-16' AND DATE '2022-06-15'
),
strict_flag AS (
  SELECT l.*, ok AND lower(cbs_log_payee_particulars) NOT LIKE '%withdraw%from%'
                 AND lower(cbs_log_payer_particulars) NOT LIKE '%transfer%to%' AS sok
  FROM elig_flag l
),
txng AS (
  SELECT DISTINCT s.customer_id AS user_id FROM strict_flag s
  WHERE s.reconciliation_id IS NOT NULL
    AND s.updated_at = (SELECT max(x.updated_at) FROM strict_flag x WHERE x.reconciliation_id = s.reconciliation_id AND x.sok)
    AND CAST(coalesce(s.cbs_transaction_datetime, s.payment_transaction_datetime) AS DATE) BETWEEN DATE '2022-05-16' AND DATE '2022-06-15'
),
active AS (SELECT user_id FROM viewers UNION SELECT user_id FROM txng)
SELECT DISTINCT c.user_id, k.kyc_flag, k.kyc_mode, b.floored AS acc_balance, mx.off_app_2021_06, mx.off_app_2021_07, mx.off_app_2021_08, mx.off_app_2021_09, mx.off_app_2021_10, mx.off_app_2021_11, mx.off_app_2021_12, mx.off_app_2022_01, mx.off_app_2022_02, mx.off_app_2022_03, mx.off_app_2022_04, mx.off_app_2022_05, mx.off_app_2022_06, mx.in_app_2021_06, mx.in_app_2021_07, mx.in_app_2021_08, mx.in_app_2021_09, mx.in_app_2021_10, mx.in_app_2021_11, mx.in_app_2021_12, mx.in_app_2022_01, mx.in_app_2022_02, mx.in_app_2022_03, mx.in_app_2022_04, mx.in_app_2022_05, mx.in_app_2022_06, CASE WHEN act.user_id IS NOT NULL THEN 'active' END AS active_flag
FROM cohort c
LEFT JOIN kyc k ON c.user_id = k.user_id
LEFT JOIN bal b ON c.user_id = b.user_id
LEFT JOIN mx ON c.user_id = mx.user_id
LEFT JOIN (SELECT DISTINCT user_id FROM active WHERE user_id IS NOT NULL) act ON c.user_id = act.user_id
