-- Rows of the user with the most rows (ties to the smallest id).
WITH c AS (SELECT user_id, count(*) AS n FROM ltv_monthly WHERE user_id IS NOT NULL GROUP BY user_id),
pick AS (SELECT user_id FROM c ORDER BY n DESC, user_id ASC LIMIT 1)
SELECT l.user_id, l.ltv_month, l.ob_month, l.media_source, l.month_net_revenue, l.month_net_expense, l.month_net_clv
FROM ltv_monthly l WHERE l.user_id = (SELECT user_id FROM pick)
