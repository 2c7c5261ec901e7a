-- KYC seconds of known customers, once per qualifying earlier report date.
WITH r AS (SELECT DISTINCT userid, report_order_date FROM credit_reports
           WHERE TRY_CAST(nullif(bureau_score, '') AS INTEGER) BETWEEN 1 AND 6),
o AS (SELECT DISTINCT prospective_user_id AS user_id, user_saving_account_created_date AS created,
             full_kyc_completion_date AS kyc_done
      FROM onboarding WHERE user_saving_account_created_date IS NOT NULL AND full_kyc_completion_date IS NOT NULL)
SELECT o.user_id, o.created, o.kyc_done, r.report_order_date, date_sub('second', o.created, o.kyc_done) AS seconds
FROM o JOIN r ON o.user_id = r.userid AND TRY_CAST(r.report_order_date AS DATE) <= CAST(o.created AS DATE)
