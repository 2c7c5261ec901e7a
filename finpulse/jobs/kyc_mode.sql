-- Full-KYC users by KYC speed (whole minutes truncated toward zero).
SELECT DISTINCT prospective_user_id AS user_id, 'FKYC' AS kyc_flag,
       CASE WHEN date_sub('minute', user_saving_account_created_date, full_kyc_completion_date) < 30 THEN 'ETB' ELSE 'VKYC' END AS kyc_mode,
       user_saving_account_created_date AS created, full_kyc_completion_date AS kyc_done,
       date_sub('minute', user_saving_account_created_date, full_kyc_completion_date) AS minutes
FROM onboarding
WHERE user_saving_account_type = 'full' AND user_saving_account_created_date IS NOT NULL AND full_kyc_completion_date IS NOT NULL
