-- Cash per order from patients, clinics and insurers.
WITH cash AS (
    SELECT invoice_id, sum(amount)::DOUBLE AS amount
    FROM payments WHERE pay_method IN ('cc', 'chck', 'et', 'ref') AND voided_by_payment_id IS NULL GROUP BY invoice_id
),
remitted AS (
    SELECT order_id, coalesce(sum(paid), 0) AS paid FROM remittances WHERE duplicate_of_batch_id IS NULL GROUP BY order_id
),
counted AS (SELECT *, count(invoice_id) OVER (PARTITION BY invoice_id) AS invoice_orders FROM lab_orders)
SELECT order_id, invoice_orders,
       coalesce(if(bill_type = 'cnsmt', 0, amount / invoice_orders), 0) AS patient_paid,
       coalesce(if(bill_type = 'cnsmt', amount / invoice_orders, 0), 0) AS physician_paid,
       coalesce(paid, 0)::DECIMAL(28,2) AS insurer_paid
FROM counted LEFT JOIN cash USING (invoice_id) LEFT JOIN remitted USING (order_id)
WHERE amount IS NOT NULL OR paid IS NOT NULL
