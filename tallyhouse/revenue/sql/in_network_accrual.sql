-- Expected revenue of each completed in-network order.
-- uses: claim_accruals
SELECT order_id, completed_date, payer_revenue, patient_revenue, cash_revenue FROM claim_accruals WHERE network = 'INN'
