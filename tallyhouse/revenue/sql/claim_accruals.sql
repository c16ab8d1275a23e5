-- The accruals of both networks.
-- uses: completed_claims, lookback_rates, cash_pay_rates
WITH flagged AS (
    SELECT *,
           claim_status IN ('canceled', 'on_hold', 'denied', 'retraction', 'chose_cash', 'max_oop', 'chose_consignment')
               OR (claim_status = 'unmatched_payer' AND network = 'OON')
               OR (claim_status = 'more_info' AND year(completed_at) < 2018) AS is_void,
           EXISTS (SELECT 1 FROM reference_sheets s WHERE sheet = 'sponsored_clinic' AND s.clinic_id = c.clinic_id)
               AS is_sponsored
    FROM completed_claims c WHERE barcode IS NOT NULL
)
SELECT o.network, o.pool, o.product, o.completed_month, order_id, completed_at::DATE AS completed_date,
       CASE WHEN is_void OR revenue_percent IS NULL OR total_charges IS NULL THEN 0
            WHEN o.network = 'OON' THEN least(revenue_percent, 1) * total_charges
            ELSE revenue_percent * total_charges END AS payer_revenue,
       if(is_void OR is_sponsored, 0, coalesce(r.avg_payment, 0)) AS patient_revenue,
       if(claim_status IN ('chose_cash', 'max_oop') AND NOT is_sponsored, coalesce(c.avg_payment, 0), 0) AS cash_revenue
FROM flagged o
LEFT JOIN lookback_rates r
  ON (r.network, r.pool, r.completed_month, r.product, r.panel, r.payer_id, r.plan_type, r.plan_name)
     IS NOT DISTINCT FROM
     (o.network, 'claim', o.completed_month, o.product, o.panel, o.payer_id, o.plan_type, o.plan_name)
LEFT JOIN cash_pay_rates c
  ON (c.network, c.completed_month, c.product, c.panel, c.payer_id)
     IS NOT DISTINCT FROM (o.network, o.completed_month, o.product, o.panel, o.payer_id)
