-- Raw and inferred channel of current rows.
WITH cur AS (
  SELECT l.* FROM ledger l
  WHERE l.reconciliation_id IS NOT NULL
    AND l.updated_at = (SELECT max(x.updated_at) FROM ledger x WHERE x.reconciliation_id = l.reconciliation_id)
)
SELECT reconciliation_id, updated_at, transaction_channel,
       CASE WHEN transaction_channel = 'MANDATE' THEN 'BANK_TRANSFER'
            WHEN transaction_channel IS NOT NULL THEN transaction_channel
            WHEN strpos(cbs_log_payee_particulars, 'TO ATM') > 0 OR strpos(cbs_log_payee_particulars, 'TO ECM') > 0
              OR strpos(cbs_log_payee_particulars, 'POS/') > 0 OR strpos(cbs_log_payee_particulars, 'POS ') > 0 THEN 'DEBIT_CARD'
            WHEN strpos(cbs_log_payee_particulars, 'UPIOUT') > 0 OR strpos(cbs_log_payer_particulars, 'UPI') > 0 THEN 'UPI'
            WHEN (transaction_type = 'WITHDRAWAL' AND (strpos(cbs_log_payee_particulars, 'IMPS') > 0
                   OR strpos(cbs_log_payee_particulars, 'NFT') > 0 OR strpos(cbs_log_payee_particulars, 'IFN') > 0))
              OR (transaction_type = 'DEPOSIT' AND (strpos(cbs_log_payer_particulars, 'IMPS') > 0
                   OR strpos(cbs_log_payer_particulars, 'NFT') > 0 OR strpos(cbs_log_payer_particulars, 'IFN') > 0))
              THEN 'BANK_TRANSFER'
       END AS inferred_channel
FROM cur
