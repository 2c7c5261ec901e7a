-- Per-user CLV over the window.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01')
SELECT user_id, sum(month_net_clv) AS clv FROM w GROUP BY user_id
