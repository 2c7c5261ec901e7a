-- Distinct (user, level) of users in the window.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01')
SELECT DISTINCT aux_raw_user_id AS user_id, membership_level FROM membership
WHERE aux_raw_user_id IN (SELECT user_id FROM w)
