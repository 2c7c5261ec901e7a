-- Top 50 and bottom 10 users by summed daily average balance.
WITH u AS (SELECT user_id, max(n_days) AS d, sum(daily_avg_balance) AS s FROM eod_balance GROUP BY user_id),
v AS (SELECT user_id, s FROM u WHERE s IS NOT NULL)
(SELECT 'top' AS "end", user_id, s AS sum_daily_avg_balance FROM v ORDER BY s DESC, user_id ASC LIMIT 50)
UNION ALL
(SELECT 'bottom' AS "end", user_id, s AS sum_daily_avg_balance FROM v ORDER BY s ASC, user_id ASC LIMIT 10)
