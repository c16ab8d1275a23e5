-- Receipts on unaccrued clinic orders, allocated by price.
-- uses: clinic_orders
SELECT order_id, clinic_id, greatest(completed_at, paid_at)::DATE AS rec_date, sum(amount * price_share) AS revenue
FROM clinic_orders JOIN payments USING (invoice_id)
WHERE NOT is_accrued AND voided_by_payment_id IS NULL AND pay_method IN ('cc', 'chck', 'et', 'ref')
GROUP BY ALL
