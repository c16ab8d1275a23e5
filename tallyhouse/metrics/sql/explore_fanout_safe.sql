-- Orders, remittances and payments per product and bill type, each row once.
WITH totals AS (
    SELECT product, bill_type, count(*) AS order_count, coalesce(sum(total_charges), 0)::DECIMAL(28,2) AS charges,
           avg(total_charges) AS avg_charges, list(order_id) AS order_ids, list(invoice_id) AS invoice_ids
    FROM lab_orders GROUP BY product, bill_type
)
SELECT * EXCLUDE (order_ids, invoice_ids),
       (SELECT count(*) FROM remittances WHERE list_contains(order_ids, order_id)) AS remittance_count,
       (SELECT coalesce(sum(paid), 0) FROM remittances WHERE list_contains(order_ids, order_id))::DECIMAL(28,2)
           AS insurer_paid,
       (SELECT count(*) FROM payments WHERE list_contains(invoice_ids, invoice_id)) AS payment_count,
       (SELECT coalesce(sum(amount), 0) FROM payments WHERE list_contains(invoice_ids, invoice_id))::DECIMAL(28,2)
           AS payment_total
FROM totals
