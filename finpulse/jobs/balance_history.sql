-- Daily balance rows of the user with the most rows (ties to the smallest id).
WITH c AS (SELECT user_id, count(*) AS n FROM eod_balance WHERE user_id IS NOT NULL GROUP BY user_id),
pick AS (SELECT user_id FROM c ORDER BY n DESC, user_id ASC LIMIT 1)
SELECT e.user_id, e.update_date, e.n_days, e.balance, e.daily_avg_balance
FROM eod_balance e WHERE e.user_id = (SELECT user_id FROM pick)
