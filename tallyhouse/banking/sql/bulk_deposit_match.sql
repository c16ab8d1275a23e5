-- The batches, or else the posted checks, behind each check of a bulk deposit.
-- uses: open_deposits, claim_batches
WITH checks AS (
    SELECT DISTINCT * FROM (SELECT line_id, deposit_date, unnest(check_numbers) AS check_number FROM open_deposits)
    WHERE check_number <> ''
),
by_batch AS (
    SELECT line_id, check_number, batch_id, NULL::VARCHAR AS transaction_id, batch_paid AS matched_amount
    FROM checks JOIN claim_batches ON check_number = ltrim(regexp_replace(trace_number, '^[^-]*-', ''), '0')
    WHERE abs(deposit_date - date_paid) < 30
)
SELECT * FROM by_batch
UNION ALL
SELECT line_id, check_number, NULL, transaction_id, sum(amount)::DECIMAL(28,2)
FROM checks
ANTI JOIN by_batch USING (line_id, check_number)
JOIN payments ON check_number = ltrim(regexp_replace(transaction_id, '^[^-]*-', ''), '0')
WHERE pay_method = 'chck' AND voided_by_payment_id IS NULL
GROUP BY line_id, check_number, transaction_id
