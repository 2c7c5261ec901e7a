-- Value-window rows, report columns.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01')
SELECT user_id, ltv_month, ob_month, media_source, month_avg_balance, dc_txn_count, dc_txn_amount,
       monthly_sum_daily_pf_revenue, total_rewards_cost, month_net_expense, month_net_revenue, month_net_clv
FROM w
