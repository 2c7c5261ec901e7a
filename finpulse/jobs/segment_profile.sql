-- Segment profile: two-level aggregation over (segment, user, cohort, source).
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01'),
uc AS (SELECT user_id, sum(month_net_clv) AS clv FROM w GROUP BY user_id),
seg AS (
  SELECT user_id, 'LT100' AS segment, clv FROM uc WHERE clv <= 100
  UNION ALL
  SELECT user_id, 'GT100' AS segment, clv FROM uc WHERE clv >= 100
),
p AS (SELECT s.segment, w.user_id, w.ob_month, w.media_source, count(DISTINCT w.ltv_month) AS months,
         sum(w.dc_txn_count) AS c, sum(w.dc_txn_amount) AS a, sum(w.month_avg_balance) AS b
  FROM w JOIN seg s ON w.user_id = s.user_id
  GROUP BY 1, 2, 3, 4)
SELECT segment, count(DISTINCT user_id) AS user_count, sum(months) AS ltv_month_count, sum(c) AS dc_txn_count,
       sum(a) AS dc_txn_amount, sum(b) AS month_avg_balance
FROM p GROUP BY segment
