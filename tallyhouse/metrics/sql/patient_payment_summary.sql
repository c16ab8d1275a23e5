-- Unvoided payments and refunds on patient invoices, per month and pay method.
WITH patient_orders AS (SELECT * FROM lab_orders WHERE bill_type IN ('in', 'cc')),
totals AS (
    SELECT date_trunc('month', paid_at)::DATE AS paid_month, pay_method, count(*) AS payment_count,
           sum(amount)::DECIMAL(28,2) AS payment_total, avg(amount) AS avg_payment, list(invoice_id) AS invoice_ids
    FROM payments SEMI JOIN patient_orders USING (invoice_id)
    WHERE voided_by_payment_id IS NULL AND pay_method IN ('cc', 'chck', 'et', 'ref')
    GROUP BY paid_month, pay_method
)
SELECT * EXCLUDE (invoice_ids),
       (SELECT count(*) FROM patient_orders WHERE list_contains(invoice_ids, invoice_id)) AS order_count
FROM totals
