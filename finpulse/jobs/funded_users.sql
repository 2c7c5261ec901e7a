-- Users with positive summed daily average balance.
WITH u AS (SELECT user_id, max(n_days) AS d, sum(daily_avg_balance) AS s FROM eod_balance GROUP BY user_id)
SELECT count(*) FILTER (WHERE s > 0) AS funded_users FROM u
