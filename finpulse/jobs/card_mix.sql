-- Card transactions and amount by scope and type, August 2021 to May 2022.
SELECT dc_txn_scope, dc_txn_type, count(DISTINCT txn_id) AS txn_count, sum(txn_amount) AS txn_amount
FROM card_txns
WHERE txn_date BETWEEN DATE '2021-08-01' AND DATE '2022-05-31'
GROUP BY dc_txn_scope, dc_txn_type
