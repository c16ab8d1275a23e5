-- Each segment and month beside every history row that it may look back at, with that row's cash grossed up.
-- uses: accrual_lookback_base
WITH history AS (
    SELECT *, (completed_month + to_months(horizon + 2))::DATE AS target_month
    FROM accrual_lookback_base WHERE network = 'INN' OR horizon <= 3
),
factors AS (SELECT * FROM reference_sheets WHERE factor < 1),
grossed AS (
    SELECT h.*,
           if(network = 'INN', payer_paid::DOUBLE, coalesce(payer_paid / (1 - (
               SELECT max(factor) FROM factors f
               WHERE sheet = 'lag_oon_payer' AND start_date = target_month AND f.horizon = h.horizon
           )), 0)) AS payer_cash,
           coalesce(patient_paid / (1 - (
               SELECT max(factor) FROM factors f
               WHERE sheet = if(network = 'INN', 'lag_patient', 'lag_oon_patient')
                 AND start_date = target_month AND f.horizon = h.horizon
           )), 0) AS patient_cash
    FROM history h
),
targets AS (
    SELECT DISTINCT network, pool, completed_month, product, panel, payer_id,
           if(pool = 'claim', plan_type, NULL) AS plan_type, if(pool = 'claim', plan_name, NULL) AS plan_name
    FROM accrual_lookback_base
)
SELECT t.*, h.order_count, h.charges, h.payer_cash, h.patient_cash,
       h.product = t.product AS same_product, h.panel = t.panel AS same_panel, h.payer_id = t.payer_id AS same_payer,
       h.plan_type = t.plan_type AS same_type, h.plan_name = t.plan_name AS same_name
FROM targets t
LEFT JOIN grossed h ON h.network = t.network AND h.pool = t.pool AND h.target_month = t.completed_month
