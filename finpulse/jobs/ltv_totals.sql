-- Whole-window totals.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01')
SELECT sum(dc_txn_amount) AS dc_txn_amount, sum(dc_txn_count) AS dc_txn_count, count(DISTINCT user_id) AS users,
       sum(total_rewards_cost) AS total_rewards_cost, sum(month_avg_balance) AS month_avg_balance
FROM w
