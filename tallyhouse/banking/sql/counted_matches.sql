-- Each deposit line's matches from its best source.
-- uses: remittance_match_cascade, payment_match_cascade, card_payment_match, wire_match, bulk_deposit_match, dated_bank_lines, claim_batches
WITH all_matches (priority, match_source, line_id, batch_id, transaction_id, methods, recorded, adjustment) AS (
    SELECT 1, 'remittance', line_id, batch_id, NULL, NULL, batch_paid, adjustments FROM remittance_match_cascade
    UNION ALL
    SELECT 2, 'payment', line_id, NULL, transaction_id, ['chck', 'et', 'ref'], receipt_amount, 0
    FROM payment_match_cascade
    UNION ALL
    SELECT 3, 'card', line_id, NULL, transaction_id, [if(direction = 'Payment', 'cc', 'ref')], receipt_amount, fee
    FROM card_payment_match
    UNION ALL
    SELECT 4, 'wire', line_id, NULL, transaction_id, ['cc', 'chck', 'et'], receipt_amount, 0 FROM wire_match
    UNION ALL
    SELECT 5, 'bulk', line_id, batch_id, transaction_id, ['chck'], matched_amount, 0 FROM bulk_deposit_match
    UNION ALL
    SELECT 6, 'manual', line_id, batch_id, NULL, NULL, batch_paid, adjustments
    FROM dated_bank_lines JOIN claim_batches ON manual_batch_id = batch_id
)
SELECT * FROM all_matches QUALIFY priority = min(priority) OVER (PARTITION BY line_id)
