-- First account-creation date per user, June 2021 window applied after the minimum.
WITH cohort AS (
  SELECT prospective_user_id AS user_id, min(CAST(user_saving_account_created_date AS DATE)) AS d
  FROM onboarding WHERE user_saving_account_created_date IS NOT NULL GROUP BY 1
  HAVING min(CAST(user_saving_account_created_date AS DATE)) BETWEEN DATE '2021-06-01' AND DATE '2021-06-30'
)
SELECT user_id, d AS acc_created_date FROM cohort
