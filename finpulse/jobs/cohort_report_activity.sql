-- June 2021 cohort: KYC, floored latest balance, deposit and withdrawal activity.
WITH elig_flag AS (
  SELECT l.*,
         (payments_log_payer_particulars IS NULL
          OR (payments_log_payer_particulars <> 'App Rewards'
              AND lower(payments_log_payer_particulars) NOT LIKE '%transfer%pot%'
              AND lower(payments_log_payer_particulars) NOT LIKE '%withdraw%pot%'))
         AND (reconciliation_status IN ('RECONCILIATION_SUCCESSFUL', 'RECONCILIATION_CBS_INITIATED')
              OR (account_id LIKE '%XX%' AND reconciliation_status = 'RECONCILIATION_APP_SUCCESS')) AS ok
  FROM ledger l
),
elig AS (
  SELECT e.*, e.customer_id AS user_id,
         CAST(coalesce(e.cbs_transaction_datetime, e.payment_transaction_datetime) AS DATE) AS txn_date
  FROM elig_flag e
  WHERE e.reconciliation_id IS NOT NULL
    AND e.updated_at = (SELECT max(x.updated_at) FROM elig_flag x
                        WHERE x.reconciliation_id = e.reconciliation_id AND x.ok)
),
facts AS (
  SELECT DISTINCT reconciliation_id, user_id, txn_date, transaction_amount, transaction_type, transaction_channel,
         reconciliation_status, cbs_log_payer_particulars, debit_card_txn_type, bank_transfer_type, upi_mcc_code,
         payments_record_status
  FROM elig
),
mx AS (
  SELECT user_id,
         count(DISTINCT CASE WHEN (TRUE) AND txn_date >= DATE '2021-06-01' AND txn_date < DATE '2021-07-01' THEN reconciliation_id END) AS txns_2021_06,
         count(DISTINCT CASE WHEN (TRUE) AND txn_date >= DATE '2021-07-01' AND txn_date < DATE '2021-08-01' THEN reconciliation_id END) AS txns_2021_07,
         count(DISTINCT CASE WHEN (TRUE) AND txn_date >= DATE '2021-08-01' AND txn_date < DATE '2021-09-01' THEN reconciliation_id END) AS txns_2021_08,
         count(DISTINCT CASE WHEN (TRUE) AND txn_date >= DATE '2021-09-01' AND txn_date < DATE '2021-10-01' THEN reconciliation_id END) AS txns_2021_09,
         count(DISTINCT CASE WHEN (TRUE) AND txn_date >= DATE '2021-10-01' AND txn_date < DATE '2021-11-01' THEN reconciliation_id END) AS txns_2021_10,
         count(DISTINCT CASE WHEN (TRUE) AND txn_date >= DATE '2021-11-01' AND txn_date < DATE '2021-12-01' THEN reconciliation_id END) AS txns_2021_11,
         count(DISTINCT CASE WHEN (TRUE) AND txn_date >= DATE '2021-12-01' AND txn_date < DATE '2022-01-01' THEN reconciliation_id END) AS txns_2021_12,
         count(DISTINCT CASE WHEN (TRUE) AND txn_date >= DATE '2022-01-01' AND txn_date < DATE '2022-02-01' THEN reconciliation_id END) AS txns_2022_01,
         count(DISTINCT CASE WHEN (TRUE) AND txn_date >= DATE '2022-02-01' AND txn_date < DATE '2022-03-01' THEN reconciliation_id END) AS txns_2022_02,
         count(DISTINCT CASE WHEN (TRUE) AND txn_date >= DATE '2022-03-01' AND txn_date < DATE '2022-04-01' THEN reconciliation_id END) AS txns_2022_03,
         count(DISTINCT CASE WHEN (TRUE) AND txn_date >= DATE '2022-04-01' AND txn_date < DATE '2022-05-01' THEN reconciliation_id END) AS txns_2022_04,
         count(DISTINCT CASE WHEN (TRUE) AND txn_date >= DATE '2022-05-01' AND txn_date < DATE '2022-06-01' THEN reconciliation_id END) AS txns_2022_05,
         count(DISTINCT CASE WHEN (TRUE) AND txn_date >= DATE '2022-06-01' AND txn_date < DATE '2022-07-01' THEN reconciliation_id END) AS txns_2022_06,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL) AND txn_date >= DATE '2021-06-01' AND txn_date < DATE '2021-07-01' THEN reconciliation_id END) AS off_app_deposit_2021_06,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL) AND txn_date >= DATE '2021-07-01' AND txn_date < DATE '2021-08-01' THEN reconciliation_id END) AS off_app_deposit_2021_07,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL) AND txn_date >= DATE '2021-08-01' AND txn_date < DATE '2021-09-01' THEN reconciliation_id END) AS off_app_deposit_2021_08,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL) AND txn_date >= DATE '2021-09-01' AND txn_date < DATE '2021-10-01' THEN reconciliation_id END) AS off_app_deposit_2021_09,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL) AND txn_date >= DATE '2021-10-01' AND txn_date < DATE '2021-11-01' THEN reconciliation_id END) AS off_app_deposit_2021_10,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL) AND txn_date >= DATE '2021-11-01' AND txn_date < DATE '2021-12-01' THEN reconciliation_id END) AS off_app_deposit_2021_11,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL) AND txn_date >= DATE '2021-12-01' AND txn_date < DATE '2022-01-01' THEN reconciliation_id END) AS off_app_deposit_2021_12,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL) AND txn_date >= DATE '2022-01-01' AND txn_date < DATE '2022-02-01' THEN reconciliation_id END) AS off_app_deposit_2022_01,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL) AND txn_date >= DATE '2022-02-01' AND txn_date < DATE '2022-03-01' THEN reconciliation_id END) AS off_app_deposit_2022_02,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL) AND txn_date >= DATE '2022-03-01' AND txn_date < DATE '2022-04-01' THEN reconciliation_id END) AS off_app_deposit_2022_03,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL) AND txn_date >= DATE '2022-04-01' AND txn_date < DATE '2022-05-01' THEN reconciliation_id END) AS off_app_deposit_2022_04,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL) AND txn_date >= DATE '2022-05-01' AND txn_date < DATE '2022-06-01' THEN reconciliation_id END) AS off_app_deposit_2022_05,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL) AND txn_date >= DATE '2022-06-01' AND txn_date < DATE '2022-07-01' THEN reconciliation_id END) AS off_app_deposit_2022_06,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel IS NULL) AND txn_date >= DATE '2021-06-01' AND txn_date < DATE '2021-07-01' THEN reconciliation_id END) AS off_app_withdrawal_2021_06,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel IS NULL) AND txn_date >= DATE '2021-07-01' AND txn_date < DATE '2021-08-01' THEN reconciliation_id END) AS off_app_withdrawal_2021_07,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel IS NULL) AND txn_date >= DATE '2021-08-01' AND txn_date < DATE '2021-09-01' THEN reconciliation_id END) AS off_app_withdrawal_2021_08,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel IS NULL) AND txn_date >= DATE '2021-09-01' AND txn_date < DATE '2021-10-01' THEN reconciliation_id END) AS off_app_withdrawal_2021_09,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel IS NULL) AND txn_date >= DATE '2021-10-01' AND txn_date < DATE '2021-11-01' THEN reconciliation_id END) AS off_app_withdrawal_2021_10,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel IS NULL) AND txn_date >= DATE '2021-11-01' AND txn_date < DATE '2021-12-01' THEN reconciliation_id END) AS off_app_withdrawal_2021_11,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel IS NULL) AND txn_date >= DATE '2021-12-01' AND txn_date < DATE '2022-01-01' THEN reconciliation_id END) AS off_app_withdrawal_2021_12,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel IS NULL) AND txn_date >= DATE '2022-01-01' AND txn_date < DATE '2022-02-01' THEN reconciliation_id END) AS off_app_withdrawal_2022_01,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel IS NULL) AND txn_date >= DATE '2022-02-01' AND txn_date < DATE '2022-03-01' THEN reconciliation_id END) AS off_app_withdrawal_2022_02,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel IS NULL) AND txn_date >= DATE '2022-03-01' AND txn_date < DATE '2022-04-01' THEN reconciliation_id END) AS off_app_withdrawal_2022_03,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel IS NULL) AND txn_date >= DATE '2022-04-01' AND txn_date < DATE '2022-05-01' THEN reconciliation_id END) AS off_app_withdrawal_2022_04,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel IS NULL) AND txn_date >= DATE '2022-05-01' AND txn_date < DATE '2022-06-01' THEN reconciliation_id END) AS off_app_withdrawal_2022_05,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel IS NULL) AND txn_date >= DATE '2022-06-01' AND txn_date < DATE '2022-07-01' THEN reconciliation_id END) AS off_app_withdrawal_2022_06,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel = 'ADD_MONEY') AND txn_date >= DATE '2021-06-01' AND txn_date < DATE '2021-07-01' THEN reconciliation_id END) AS add_money_2021_06,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel = 'ADD_MONEY') AND txn_date >= DATE '2021-07-01' AND txn_date < DATE '2021-08-01' THEN reconciliation_id END) AS add_money_2021_07,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel = 'ADD_MONEY') AND txn_date >= DATE '2021-08-01' AND txn_date < DATE '2021-09-01' THEN reconciliation_id END) AS add_money_2021_08,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel = 'ADD_MONEY') AND txn_date >= DATE '2021-09-01' AND txn_date < DATE '2021-10-01' THEN reconciliation_id END) AS add_money_2021_09,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel = 'ADD_MONEY') AND txn_date >= DATE '2021-10-01' AND txn_date < DATE '2021-11-01' THEN reconciliation_id END) AS add_money_2021_10,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel = 'ADD_MONEY') AND txn_date >= DATE '2021-11-01' AND txn_date < DATE '2021-12-01' THEN reconciliation_id END) AS add_money_2021_11,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel = 'ADD_MONEY') AND txn_date >= DATE '2021-12-01' AND txn_date < DATE '2022-01-01' THEN reconciliation_id END) AS add_money_2021_12,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel = 'ADD_MONEY') AND txn_date >= DATE '2022-01-01' AND txn_date < DATE '2022-02-01' THEN reconciliation_id END) AS add_money_2022_01,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel = 'ADD_MONEY') AND txn_date >= DATE '2022-02-01' AND txn_date < DATE '2022-03-01' THEN reconciliation_id END) AS add_money_2022_02,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel = 'ADD_MONEY') AND txn_date >= DATE '2022-03-01' AND txn_date < DATE '2022-04-01' THEN reconciliation_id END) AS add_money_2022_03,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel = 'ADD_MONEY') AND txn_date >= DATE '2022-04-01' AND txn_date < DATE '2022-05-01' THEN reconciliation_id END) AS add_money_2022_04,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel = 'ADD_MONEY') AND txn_date >= DATE '2022-05-01' AND txn_date < DATE '2022-06-01' THEN reconciliation_id END) AS add_money_2022_05,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel = 'ADD_MONEY') AND txn_date >= DATE '2022-06-01' AND txn_date < DATE '2022-07-01' THEN reconciliation_id END) AS add_money_2022_06,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND bank_transfer_type = 'SB_INTEREST') AND txn_date >= DATE '2021-06-01' AND txn_date < DATE '2021-07-01' THEN reconciliation_id END) AS interest_credit_2021_06,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND bank_transfer_type = 'SB_INTEREST') AND txn_date >= DATE '2021-07-01' AND txn_date < DATE '2021-08-01' THEN reconciliation_id END) AS interest_credit_2021_07,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND bank_transfer_type = 'SB_INTEREST') AND txn_date >= DATE '2021-08-01' AND txn_date < DATE '2021-09-01' THEN reconciliation_id END) AS interest_credit_2021_08,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND bank_transfer_type = 'SB_INTEREST') AND txn_date >= DATE '2021-09-01' AND txn_date < DATE '2021-10-01' THEN reconciliation_id END) AS interest_credit_2021_09,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND bank_transfer_type = 'SB_INTEREST') AND txn_date >= DATE '2021-10-01' AND txn_date < DATE '2021-11-01' THEN reconciliation_id END) AS interest_credit_2021_10,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND bank_transfer_type = 'SB_INTEREST') AND txn_date >= DATE '2021-11-01' AND txn_date < DATE '2021-12-01' THEN reconciliation_id END) AS interest_credit_2021_11,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND bank_transfer_type = 'SB_INTEREST') AND txn_date >= DATE '2021-12-01' AND txn_date < DATE '2022-01-01' THEN reconciliation_id END) AS interest_credit_2021_12,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND bank_transfer_type = 'SB_INTEREST') AND txn_date >= DATE '2022-01-01' AND txn_date < DATE '2022-02-01' THEN reconciliation_id END) AS interest_credit_2022_01,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND bank_transfer_type = 'SB_INTEREST') AND txn_date >= DATE '2022-02-01' AND txn_date < DATE '2022-03-01' THEN reconciliation_id END) AS interest_credit_2022_02,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND bank_transfer_type = 'SB_INTEREST') AND txn_date >= DATE '2022-03-01' AND txn_date < DATE '2022-04-01' THEN reconciliation_id END) AS interest_credit_2022_03,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND bank_transfer_type = 'SB_INTEREST') AND txn_date >= DATE '2022-04-01' AND txn_date < DATE '2022-05-01' THEN reconciliation_id END) AS interest_credit_2022_04,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND bank_transfer_type = 'SB_INTEREST') AND txn_date >= DATE '2022-05-01' AND txn_date < DATE '2022-06-01' THEN reconciliation_id END) AS interest_credit_2022_05,
         count(DISTINCT CASE WHEN (transaction_type = 'DEPOSIT' AND transaction_channel IS NULL AND bank_transfer_type = 'SB_INTEREST') AND txn_date >= DATE '2022-06-01' AND txn_date < DATE '2022-07-01' THEN reconciliation_id END) AS interest_credit_2022_06,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ATM_WITH') AND txn_date >= DATE '2021-06-01' AND txn_date < DATE '2021-07-01' THEN reconciliation_id END) AS atm_2021_06,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ATM_WITH') AND txn_date >= DATE '2021-07-01' AND txn_date < DATE '2021-08-01' THEN reconciliation_id END) AS atm_2021_07,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ATM_WITH') AND txn_date >= DATE '2021-08-01' AND txn_date < DATE '2021-09-01' THEN reconciliation_id END) AS atm_2021_08,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ATM_WITH') AND txn_date >= DATE '2021-09-01' AND txn_date < DATE '2021-10-01' THEN reconciliation_id END) AS atm_2021_09,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ATM_WITH') AND txn_date >= DATE '2021-10-01' AND txn_date < DATE '2021-11-01' THEN reconciliation_id END) AS atm_2021_10,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ATM_WITH') AND txn_date >= DATE '2021-11-01' AND txn_date < DATE '2021-12-01' THEN reconciliation_id END) AS atm_2021_11,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ATM_WITH') AND txn_date >= DATE '2021-12-01' AND txn_date < DATE '2022-01-01' THEN reconciliation_id END) AS atm_2021_12,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ATM_WITH') AND txn_date >= DATE '2022-01-01' AND txn_date < DATE '2022-02-01' THEN reconciliation_id END) AS atm_2022_01,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ATM_WITH') AND txn_date >= DATE '2022-02-01' AND txn_date < DATE '2022-03-01' THEN reconciliation_id END) AS atm_2022_02,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ATM_WITH') AND txn_date >= DATE '2022-03-01' AND txn_date < DATE '2022-04-01' THEN reconciliation_id END) AS atm_2022_03,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ATM_WITH') AND txn_date >= DATE '2022-04-01' AND txn_date < DATE '2022-05-01' THEN reconciliation_id END) AS atm_2022_04,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ATM_WITH') AND txn_date >= DATE '2022-05-01' AND txn_date < DATE '2022-06-01' THEN reconciliation_id END) AS atm_2022_05,
         count(DISTINCT CASE WHEN (transaction_type = 'WITHDRAWAL' AND transaction_channel = 'DEBIT_CARD' AND debit_card_txn_type = 'ATM_WITH') AND txn_date >= DATE '2022-06-01' AND txn_date < DATE '2022-07-01' THEN reconciliation_id END) AS atm_2022_06
  FROM facts WHERE user_id IS NOT NULL GROUP BY user_id
),
cohort AS (
  SELECT prospective_user_id AS user_id, min(CAST(user_saving_account_created_date AS DATE)) AS d
  FROM onboarding WHERE user_saving_account_created_date IS NOT NULL GROUP BY 1
  HAVING min(CAST(user_saving_account_created_date AS DATE)) BETWEEN DATE '2021-06-01' AND DATE '2021-06-30'
),
kyc AS (
  SELECT DISTINCT prospective_user_id AS user_id, 'FKYC' AS kyc_flag,
         CASE WHEN date_sub('minute', user_saving_account_created_date, full_kyc_completion_date) < 30 THEN 'ETB' ELSE 'VKYC' END AS kyc_mode
  FROM onboarding
  WHERE user_saving_account_type = 'full' AND user_saving_account_created_date IS NOT NULL AND full_kyc_completion_date IS NOT NULL
),
pick AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY user_id, account_id, update_date
                                   ORDER BY cbs_txn_date DESC NULLS LAST, current_balance DESC NULLS LAST) AS rn
    FROM account_balance a WHERE update_date = (SELECT max(update_date) FROM account_balance)) WHERE rn = 1
),
bal AS (SELECT user_id, update_date, sum(current_balance) AS raw_balance,
               CASE WHEN sum(current_balance) < 0 THEN 0 ELSE sum(current_balance) END AS floored
        FROM pick GROUP BY 1, 2)
SELECT DISTINCT c.user_id, k.kyc_flag, k.kyc_mode, b.floored AS acc_balance, mx.txns_2021_06, mx.txns_2021_07, mx.txns_2021_08, mx.txns_2021_09, mx.txns_2021_10, mx.txns_2021_11, mx.txns_2021_12, mx.txns_2022_01, mx.txns_2022_02, mx.txns_2022_03, mx.txns_2022_04, mx.txns_2022_05, mx.txns_2022_06, mx.off_app_deposit_2021_06, mx.off_app_deposit_2021_07, mx.off_app_deposit_2021_08, mx.off_app_deposit_2021_09, mx.off_app_deposit_2021_10, mx.off_app_deposit_2021_11, mx.off_app_deposit_2021_12, mx.off_app_deposit_2022_01, mx.off_app_deposit_2022_02, mx.off_app_deposit_2022_03, mx.off_app_deposit_2022_04, mx.off_app_deposit_2022_05, mx.off_app_deposit_2022_06, mx.off_app_withdrawal_2021_06, mx.off_app_withdrawal_2021_07, mx.off_app_withdrawal_2021_08, mx.off_app_withdrawal_2021_09, mx.off_app_withdrawal_2021_10, mx.off_app_withdrawal_2021_11, mx.off_app_withdrawal_2021_12, mx.off_app_withdrawal_2022_01, mx.off_app_withdrawal_2022_02, mx.off_app_withdrawal_2022_03, mx.off_app_withdrawal_2022_04, mx.off_app_withdrawal_2022_05, mx.off_app_withdrawal_2022_06, mx.add_money_2021_06, mx.add_money_2021_07, mx.add_money_2021_08, mx.add_money_2021_09, mx.add_money_2021_10, mx.add_money_2021_11, mx.add_money_2021_12, mx.add_money_2022_01, mx.add_money_2022_02, mx.add_money_2022_03, mx.add_money_2022_04, mx.add_money_2022_05, mx.add_money_2022_06, mx.interest_credit_2021_06, mx.interest_credit_2021_07, mx.interest_credit_2021_08, mx.interest_credit_2021_09, mx.interest_credit_2021_10, mx.interest_credit_2021_11, mx.interest_credit_2021_12, mx.interest_credit_2022_01, mx.interest_credit_2022_02, mx.interest_credit_2022_03, mx.interest_credit_2022_04, mx.interest_credit_2022_05, mx.interest_credit_2022_06, mx.atm_2021_06, mx.atm_2021_07, mx.atm_2021_08, mx.atm_2021_09, mx.atm_2021_10, mx.atm_2021_11, mx.atm_2021_12, mx.atm_2022_01, mx.atm_2022_02, mx.atm_2022_03, mx.atm_2022_04, mx.atm_2022_05, mx.atm_2022_06
FROM cohort c
LEFT JOIN kyc k ON c.user_id = k.user_id
LEFT JOIN bal b ON c.user_id = b.user_id
LEFT JOIN mx ON c.user_id = mx.user_id
