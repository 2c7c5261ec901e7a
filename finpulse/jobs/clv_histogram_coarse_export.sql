-- Per month, users per eight-bin label of that month's CLV.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01'),
u AS (SELECT ltv_month, user_id, sum(month_net_clv) AS v FROM w WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT ltv_month,
       CASE WHEN v <= -1000 THEN '<= -1K' WHEN v >= -1000 AND v < -100 THEN '[-1K,-100)'
            WHEN v >= -100 AND v < -10 THEN '[-100, -10)' WHEN v >= -10 AND v < 0 THEN '[-10,0)'
            WHEN v >= 0 AND v < 10 THEN '[0,10)' WHEN v >= 10 AND v < 100 THEN '[10,100)'
            WHEN v >= 100 AND v < 1000 THEN '[100, 1K)' WHEN v >= 1000 THEN '>= 1K' END AS ltv_bin,
       count(DISTINCT user_id) AS user_count
FROM u GROUP BY 1, 2
