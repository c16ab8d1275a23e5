-- Card deposits and the posted card payments or refunds with their charge id.
-- uses: card_gateway_deposits
WITH receipts AS (
    SELECT transaction_id, if(pay_method = 'cc', 'Payment', 'Refund') AS direction,
           sum(amount)::DECIMAL(28,2) AS receipt_amount
    FROM payments WHERE pay_method IN ('cc', 'ref') AND voided_by_payment_id IS NULL
    GROUP BY ALL
)
SELECT line_id, transaction_id, d.direction, deposit_amount, fee, receipt_amount
FROM card_gateway_deposits d
JOIN receipts r ON r.direction = d.direction AND recon_key = replace(transaction_id, ' TANDEM', '')
WHERE year(deposit_date) > 2017 AND recon_key <> ''
