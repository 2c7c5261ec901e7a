-- Monthly KPIs over the whole table.
SELECT ltv_month, count(DISTINCT user_id) AS users, sum(eom_balance) AS eom_balance,
       sum(month_avg_balance) AS month_avg_balance, sum(dc_txn_count) AS dc_txn_count, sum(dc_txn_amount) AS dc_txn_amount,
       sum(month_net_expense) AS month_net_expense, sum(month_net_revenue) AS month_net_revenue,
       sum(month_net_clv) AS month_net_clv
FROM ltv_monthly GROUP BY ltv_month
