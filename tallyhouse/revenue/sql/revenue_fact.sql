-- All revenue streams of orders that were not canceled.
-- uses: claim_accruals, invoice_flux_factor, consignment_revenue, self_pay_accrual
WITH streams AS (
    SELECT order_id, lower(network) || unnest(['_payer', '_patient', '_cash', '_flux']) AS revenue_type,
           completed_date AS rec_date, network AS aggregate_type,
           unnest([payer_revenue, patient_revenue, cash_revenue,
                   (patient_revenue + cash_revenue) * (coalesce(flux_factor, 1) - 1)]) AS revenue
    FROM claim_accruals LEFT JOIN invoice_flux_factor USING (network, pool, product, completed_month)
    UNION ALL
    SELECT order_id, revenue_type, rec_date, 'Consignment', revenue FROM consignment_revenue WHERE rec_date IS NOT NULL
    UNION ALL
    SELECT order_id, 'self_pay', completed_date, 'CC', accrual FROM self_pay_accrual
)
SELECT * REPLACE (if(abs(revenue) < 0.000001, 0, revenue) AS revenue)
FROM streams
WHERE order_id IN (SELECT order_id FROM lab_orders WHERE order_status <> 'canceled')
