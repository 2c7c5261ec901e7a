-- Months of the value window in which a customer earned more than they cost.
SELECT * FROM ltv_monthly WHERE ltv_month BETWEEN DATE '2021-08-01' AND DATE '2022-05-01' AND month_net_clv > 0
