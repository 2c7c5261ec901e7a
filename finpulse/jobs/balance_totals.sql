-- Total daily average balance, summed per-user day counters, users.
WITH u AS (SELECT user_id, max(n_days) AS d, sum(daily_avg_balance) AS s FROM eod_balance GROUP BY user_id)
SELECT sum(s) AS sum_daily_avg_balance, sum(d) AS sum_days, count(user_id) AS user_count FROM u
