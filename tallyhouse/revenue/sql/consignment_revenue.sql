-- Accrued clinic orders and their share of write-offs.
-- uses: clinic_orders
SELECT order_id, 'consignment' AS revenue_type,
       CASE WHEN NOT is_sponsored THEN completed_at::DATE WHEN invoiced_at IS NULL THEN NULL
            ELSE greatest(completed_at::DATE, invoiced_at::DATE - 1) END AS rec_date,
       coalesce(item_amount, 0)::DOUBLE AS revenue
FROM clinic_orders WHERE is_accrued
UNION ALL
SELECT order_id, 'consignment_comp', paid_at::DATE, -sum(amount) * price_share
FROM clinic_orders JOIN payments USING (invoice_id)
WHERE is_accrued AND pay_method = 'comp'
GROUP BY order_id, paid_at::DATE, price_share
