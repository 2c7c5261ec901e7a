-- Least and greatest per-user total CLV over the whole table.
SELECT min(t) AS min_clv, max(t) AS max_clv FROM (SELECT sum(month_net_clv) AS t FROM ltv_monthly GROUP BY user_id)
