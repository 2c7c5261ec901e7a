-- Users per twelve-bin CLV label over the window.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01'),
u AS (SELECT user_id, sum(month_net_clv) AS v FROM w WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CASE WHEN v < -50000 THEN '-50K+' WHEN v < -10000 THEN '[-50K,-10K)' WHEN v < -1000 THEN '[-10K,-1K)'
            WHEN v < -100 THEN '[-1K,-100)' WHEN v < -10 THEN '[-100, -10)' WHEN v < 0 THEN '[-10,0)'
            WHEN v < 10 THEN '[0,10)' WHEN v < 100 THEN '[10,100)' WHEN v < 1000 THEN '[100, 1K)'
            WHEN v < 10000 THEN '[1K, 10K)' WHEN v < 50000 THEN '[10K, 50K)' WHEN v >= 50000 THEN '50K+' END AS ltv_bin, count(DISTINCT user_id) AS user_count FROM u GROUP BY 1
