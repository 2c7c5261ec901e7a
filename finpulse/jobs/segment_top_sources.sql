-- Sources of low-value users by user count.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01'),
uc AS (SELECT user_id, sum(month_net_clv) AS clv FROM w GROUP BY user_id),
seg AS (
  SELECT user_id, 'LT100' AS segment, clv FROM uc WHERE clv <= 100
  UNION ALL
  SELECT user_id, 'GT100' AS segment, clv FROM uc WHERE clv >= 100
),
p AS (SELECT DISTINCT user_id, media_source FROM w)
SELECT p.media_source, count(DISTINCT p.user_id) AS user_count
FROM p JOIN seg s ON p.user_id = s.user_id AND s.segment = 'LT100' GROUP BY 1
