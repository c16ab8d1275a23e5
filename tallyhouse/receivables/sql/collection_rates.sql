-- Collection rates in percent per invoice month and product.
-- uses: patient_collections, order_payments
WITH invoices AS (
    SELECT c.*, product, date_trunc('month', invoiced_at)::DATE AS invoice_month,
           (SELECT coalesce(sum(amount), 0) FROM order_payments p
            WHERE p.order_id = c.order_id AND pay_method = 'comp' AND transaction_id IN ('COMP_OPR', 'COMP_HONOR'))
               AS corrections
    FROM patient_collections c JOIN lab_orders USING (order_id)
    WHERE invoiced_at IS NOT NULL
)
SELECT invoice_month, product, coalesce(sum(invoice_amount), 0)::DECIMAL(28,2) AS invoiced,
       (invoiced - sum(corrections))::DECIMAL(28,2) AS net_invoiced,
       sum(i.collected)::DECIMAL(28,2) AS collected,
       coalesce(100 * sum(i.collected)::DOUBLE / nullif(invoiced, 0), 0) AS rate_before_comp,
       coalesce(100 * sum(i.collected)::DOUBLE / nullif(net_invoiced, 0), 0) AS rate_after_comp,
       coalesce(100 * sum(paid_30)::DOUBLE / nullif(net_invoiced, 0), 0) AS rate_30,
       coalesce(100 * sum(paid_60)::DOUBLE / nullif(net_invoiced, 0), 0) AS rate_60,
       coalesce(100 * sum(paid_90)::DOUBLE / nullif(net_invoiced, 0), 0) AS rate_90,
       coalesce(100 * sum(paid_120)::DOUBLE / nullif(net_invoiced, 0), 0) AS rate_120,
       coalesce(100 * (invoiced - sum(i.collected) - sum(comps))::DOUBLE / nullif(invoiced, 0), 0) AS outstanding_rate
FROM invoices i
GROUP BY invoice_month, product
