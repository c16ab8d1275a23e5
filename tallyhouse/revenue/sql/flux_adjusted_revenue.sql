-- Patient revenue before and after the flux factor.
-- uses: claim_accruals, invoice_flux_factor
SELECT order_id, network, pool, product, completed_month, flux_factor, patient_revenue + cash_revenue AS original_revenue,
       original_revenue * (coalesce(flux_factor, 1) - 1) AS flux_revenue,
       original_revenue * coalesce(flux_factor, 1) AS adjusted_revenue
FROM claim_accruals LEFT JOIN invoice_flux_factor USING (network, pool, product, completed_month)
WHERE abs(original_revenue) >= 0.000001 AND order_id IN (SELECT order_id FROM lab_orders WHERE order_status <> 'canceled')
