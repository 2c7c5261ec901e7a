-- Monthly sums of value components over the window.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01')
SELECT ltv_month, sum(domestic_interchange_revenue) AS domestic_interchange_revenue,
       sum(intl_interchange_revenue) AS intl_interchange_revenue,
       sum(monthly_sum_daily_pf_revenue) AS monthly_sum_daily_pf_revenue, sum(total_rewards_cost) AS total_rewards_cost,
       sum(domestic_atm_cost) AS domestic_atm_cost, sum(domestic_non_atm_cost) AS domestic_non_atm_cost,
       sum(intl_atm_cost) AS intl_atm_cost, sum(intl_non_atm_cost) AS intl_non_atm_cost,
       sum(month_net_expense) AS month_net_expense, sum(month_net_revenue) AS month_net_revenue,
       sum(month_net_clv) AS month_net_clv
FROM w GROUP BY ltv_month
