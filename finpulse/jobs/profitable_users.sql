-- Users with strictly positive total CLV over the whole table.
SELECT count(*) AS profitable_users FROM (
  SELECT user_id FROM ltv_monthly WHERE user_id IS NOT NULL GROUP BY user_id HAVING sum(month_net_clv) > 0)
