-- Summary statistics of monthly CLV totals over the window.
WITH w AS (SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01'),
u AS (SELECT CAST(sum(month_net_clv) AS DOUBLE) AS v FROM w GROUP BY ltv_month)
SELECT count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM u
