-- Seven reward point totals per segment.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01'),
uc AS (SELECT user_id, sum(month_net_clv) AS clv FROM w GROUP BY user_id),
seg AS (
  SELECT user_id, 'LT100' AS segment, clv FROM uc WHERE clv <= 100
  UNION ALL
  SELECT user_id, 'GT100' AS segment, clv FROM uc WHERE clv >= 100
),
m AS (SELECT user_id, CAST(date_trunc('month', txn_date) AS DATE) AS txn_mo, sum(upi_jewels) AS upi_jewels,
             sum(dc_jewels) AS dc_jewels, sum(nujo_jewels) AS nujo_jewels, sum(activation_jewels) AS activation_jewels,
             sum(referral_jewels) AS referral_jewels, sum(merchant_jewels) AS merchant_jewels, sum(sc_jewels) AS sc_jewels
      FROM user_rewards GROUP BY 1, 2),
t AS (SELECT DISTINCT s.segment, m.* FROM m JOIN seg s ON m.user_id = s.user_id),
u AS (SELECT segment, user_id, count(DISTINCT txn_mo) AS mos, sum(upi_jewels) AS upi_jewels, sum(dc_jewels) AS dc_jewels,
             sum(nujo_jewels) AS nujo_jewels, sum(activation_jewels) AS activation_jewels,
             sum(referral_jewels) AS referral_jewels, sum(merchant_jewels) AS merchant_jewels, sum(sc_jewels) AS sc_jewels
      FROM t GROUP BY 1, 2)
SELECT segment, count(DISTINCT user_id) AS user_count, sum(mos) AS txn_mo_count, sum(upi_jewels) AS upi_jewels,
       sum(dc_jewels) AS dc_jewels, sum(nujo_jewels) AS nujo_jewels, sum(activation_jewels) AS activation_jewels,
       sum(referral_jewels) AS referral_jewels, sum(merchant_jewels) AS merchant_jewels, sum(sc_jewels) AS sc_jewels
FROM u GROUP BY segment
