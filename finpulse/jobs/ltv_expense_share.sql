-- Cost-line shares of monthly net expense over the window.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01'),
m AS (SELECT ltv_month, sum(total_rewards_cost) AS r, sum(domestic_atm_cost) AS da, sum(domestic_non_atm_cost) AS dn,
             sum(intl_atm_cost) AS ia, sum(intl_non_atm_cost) AS inn, sum(month_net_expense) AS e
      FROM w GROUP BY ltv_month)
SELECT ltv_month, CAST(r AS DOUBLE) / nullif(CAST(e AS DOUBLE), 0) AS rewards_share,
       CAST(da AS DOUBLE) / nullif(CAST(e AS DOUBLE), 0) AS domestic_atm_share,
       CAST(dn AS DOUBLE) / nullif(CAST(e AS DOUBLE), 0) AS domestic_non_atm_share,
       CAST(ia AS DOUBLE) / nullif(CAST(e AS DOUBLE), 0) AS intl_atm_share,
       CAST(inn AS DOUBLE) / nullif(CAST(e AS DOUBLE), 0) AS intl_non_atm_share
FROM m
