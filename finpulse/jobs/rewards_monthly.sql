-- Reward point categories per user and month.
SELECT user_id, CAST(date_trunc('month', txn_date) AS DATE) AS txn_mo,
       sum(upi_jewels) AS upi_jewels, sum(dc_jewels) AS dc_jewels, sum(nujo_jewels) AS nujo_jewels,
       sum(activation_jewels) AS activation_jewels, sum(referral_jewels) AS referral_jewels,
       sum(merchant_jewels) AS merchant_jewels, sum(sc_jewels) AS sc_jewels
FROM user_rewards GROUP BY 1, 2
