-- Deposits and the receipts posted under their bank reference.
-- uses: open_deposits
SELECT line_id, transaction_id, deposit_date, d.amount AS deposit_amount, sum(p.amount)::DECIMAL(28,2) AS receipt_amount
FROM open_deposits d
JOIN payments p ON nullif(ltrim(bank_ref, '0'), '') = ltrim(transaction_id, '0')
WHERE pay_method IN ('cc', 'chck', 'et') AND voided_by_payment_id IS NULL
GROUP BY ALL
