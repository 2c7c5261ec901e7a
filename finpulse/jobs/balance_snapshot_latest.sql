-- Unfloored user balances on the table-wide latest snapshot day.
WITH pick AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY user_id, account_id, update_date
                                   ORDER BY cbs_txn_date DESC NULLS LAST, current_balance DESC NULLS LAST) AS rn
    FROM account_balance a WHERE update_date = (SELECT max(update_date) FROM account_balance)) WHERE rn = 1
),
bal AS (SELECT user_id, update_date, sum(current_balance) AS raw_balance,
               CASE WHEN sum(current_balance) < 0 THEN 0 ELSE sum(current_balance) END AS floored
        FROM pick GROUP BY 1, 2)
SELECT user_id, update_date, raw_balance AS acc_balance FROM bal
