-- Users with a full account.
SELECT DISTINCT prospective_user_id AS user_id, 'FKYC' AS kyc_flag FROM onboarding WHERE user_saving_account_type = 'full'
