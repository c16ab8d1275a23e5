-- The remittance lines and payments behind matched deposits, by order.
-- uses: deposit_reconciliation, counted_matches, networked_orders
WITH matches AS (SELECT m.*, deposit_date FROM counted_matches m JOIN deposit_reconciliation USING (line_id)),
cash AS (
    SELECT line_id, remittance_id, NULL::BIGINT AS payment_id, order_id, deposit_date, match_source,
           coalesce(paid, 0)::DOUBLE AS amount
    FROM matches JOIN remittances USING (batch_id)
    WHERE duplicate_of_batch_id IS NULL AND order_id IS NOT NULL
    UNION ALL
    SELECT line_id, NULL, payment_id, order_id, deposit_date, match_source,
           amount::DOUBLE / count(*) OVER (PARTITION BY line_id, payment_id)
    FROM matches
    JOIN payments USING (transaction_id)
    LEFT JOIN (SELECT * FROM lab_orders WHERE bill_type IN ('in', 'cc')) USING (invoice_id)
    WHERE voided_by_payment_id IS NULL AND list_contains(methods, pay_method)
)
SELECT cash.*, CASE WHEN bill_type = 'in' THEN o.network END AS network,
       CASE WHEN completed_at IS NULL THEN NULL
            WHEN bill_type = 'in' AND o.network = 'INN' THEN completed_at::DATE
            ELSE greatest(completed_at::DATE, deposit_date) END AS recognition_date
FROM cash LEFT JOIN networked_orders o USING (order_id)
