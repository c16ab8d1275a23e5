-- Batches and payments that no deposit, or more than one, claims.
-- uses: deposit_reconciliation, counted_matches, claim_batches
WITH matches AS (SELECT * FROM counted_matches SEMI JOIN deposit_reconciliation USING (line_id)),
claims (receipt_type, receipt_id, receipt_date, amount, line_id) AS (
    SELECT 'batch', batch_id, date_paid, batch_paid, line_id FROM claim_batches LEFT JOIN matches USING (batch_id)
    UNION ALL
    SELECT 'payment', payment_id, paid_at::DATE, amount, line_id
    FROM payments p LEFT JOIN matches m ON m.transaction_id = p.transaction_id AND list_contains(methods, pay_method)
    WHERE pay_method IN ('cc', 'chck', 'et', 'ref') AND voided_by_payment_id IS NULL
)
SELECT receipt_type, receipt_id, receipt_date, amount, count(DISTINCT line_id) AS deposit_count,
       min(line_id) AS first_line_id, if(deposit_count = 0, 'unbanked', 'claimed_again') AS finding,
       (DATE '2019-04-15' - receipt_date)::INTEGER AS age_days
FROM claims
WHERE amount <> 0 AND (receipt_date IS NULL OR year(receipt_date) >= 2018)
GROUP BY receipt_type, receipt_id, receipt_date, amount
HAVING deposit_count <> 1
