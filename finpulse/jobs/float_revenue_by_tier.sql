-- Premium vs other members: users and balance revenue, fan-out kept.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01'),
lv AS (SELECT DISTINCT aux_raw_user_id AS user_id, membership_level FROM membership
       WHERE aux_raw_user_id IN (SELECT user_id FROM w)),
j AS (SELECT CASE WHEN lv.membership_level = 'l3' THEN 'premium' ELSE 'other' END AS tier, w.user_id,
             w.monthly_sum_daily_pf_revenue AS pf
      FROM lv JOIN w ON lv.user_id = w.user_id WHERE lv.membership_level IS NOT NULL),
u AS (SELECT tier, user_id, sum(pf) AS pf FROM j GROUP BY 1, 2)
SELECT tier, count(DISTINCT user_id) AS users, sum(pf) AS pf_rev FROM u GROUP BY tier
