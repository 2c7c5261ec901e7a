-- Users per segment and membership level.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01'),
uc AS (SELECT user_id, sum(month_net_clv) AS clv FROM w GROUP BY user_id),
seg AS (
  SELECT user_id, 'LT100' AS segment, clv FROM uc WHERE clv <= 100
  UNION ALL
  SELECT user_id, 'GT100' AS segment, clv FROM uc WHERE clv >= 100
),
lv AS (SELECT DISTINCT aux_raw_user_id AS user_id, membership_level FROM membership
       WHERE aux_raw_user_id IN (SELECT user_id FROM w))
SELECT s.segment, lv.membership_level, count(DISTINCT s.user_id) AS user_count
FROM seg s JOIN lv ON s.user_id = lv.user_id GROUP BY 1, 2
