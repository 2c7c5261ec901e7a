-- Rows and distinct users of the June 2021 cohort report with KYC modes.
WITH cohort AS (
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
r AS (SELECT DISTINCT c.user_id, k.kyc_flag, k.kyc_mode FROM cohort c LEFT JOIN kyc k ON c.user_id = k.user_id)
SELECT count(*) AS row_count, count(DISTINCT user_id) AS distinct_users FROM r
