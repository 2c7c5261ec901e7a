-- Distinct users per value segment.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01'),
uc AS (SELECT user_id, sum(month_net_clv) AS clv FROM w GROUP BY user_id),
seg AS (
  SELECT user_id, 'LT100' AS segment, clv FROM uc WHERE clv <= 100
  UNION ALL
  SELECT user_id, 'GT100' AS segment, clv FROM uc WHERE clv >= 100
)
SELECT segment, count(DISTINCT user_id) AS user_count FROM seg GROUP BY segment
