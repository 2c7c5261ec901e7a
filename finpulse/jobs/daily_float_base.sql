-- Each user's newest balance on or before every day.
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2021-08-01', DATE '2022-05-31', INTERVAL 1 DAY)) AS DATE) AS day),
b AS (SELECT user_id, update_date, coalesce(max(balance), 0) AS balance FROM eod_balance
      WHERE user_id IS NOT NULL AND update_date IS NOT NULL GROUP BY ALL),
spans AS (SELECT *, lead(update_date) OVER (PARTITION BY user_id ORDER BY update_date) AS until FROM b)
SELECT day, count(user_id) AS users, count(CASE WHEN update_date = day THEN 1 END) AS reported_users,
       coalesce(sum(greatest(balance, 0)), 0) AS float_balance, coalesce(sum(greatest(-balance, 0)), 0) AS overdrawn
FROM days LEFT JOIN spans ON update_date <= day AND (until IS NULL OR until > day)
GROUP BY day
