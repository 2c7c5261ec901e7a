-- Users, transactions and amount of domestic ATM card withdrawals, all dates.
SELECT count(DISTINCT user_id) AS users, count(DISTINCT txn_id) AS txns, sum(txn_amount) AS amount
FROM card_txns WHERE dc_txn_scope = 'DOMESTIC' AND dc_txn_type = 'ATM'
