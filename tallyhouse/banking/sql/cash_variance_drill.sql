-- The deposits, transactions and orders behind the cash report's cells that do not reconcile.
-- uses: cash_explore, deposit_reconciliation, matched_transactions
WITH behind AS (
    SELECT o.payer_id, o.clinic_id, o.product, t.network, line_id, d.deposit_date, variance, t.line_id IS NOT NULL AS is_matched,
           remittance_id, payment_id, t.order_id, amount, o.order_id IS NOT NULL AS is_found, barcode
    FROM deposit_reconciliation d
    LEFT JOIN matched_transactions t USING (line_id)
    LEFT JOIN lab_orders o ON o.order_id = t.order_id
    JOIN cash_explore c ON c.payer_id IS NOT DISTINCT FROM o.payer_id AND c.clinic_id IS NOT DISTINCT FROM o.clinic_id
                       AND c.product IS NOT DISTINCT FROM o.product AND c.network IS NOT DISTINCT FROM t.network
    WHERE abs(variance_total) >= 5
)
SELECT DISTINCT payer_id, clinic_id, product, network, 'variance_total' AS measure_name, line_id, NULL::BIGINT AS remittance_id,
       NULL::BIGINT AS payment_id, NULL::BIGINT AS order_id, deposit_date, NULL::TEXT AS barcode,
       coalesce(variance, 0)::DOUBLE AS contribution
FROM behind
UNION ALL
SELECT payer_id, clinic_id, product, network, 'cash', line_id, remittance_id, payment_id, order_id, deposit_date, NULL, coalesce(amount, 0)
FROM behind WHERE is_matched
UNION ALL
SELECT DISTINCT payer_id, clinic_id, product, network, 'order_count', NULL, NULL, NULL, order_id, NULL, barcode, 1
FROM behind WHERE is_found
