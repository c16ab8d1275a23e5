-- Booked revenue per order in overlapping buckets.
WITH entries AS (
    SELECT order_id, e.revenue_type AS kind, e.rec_date, e.revenue, 1 AS entry
    FROM (SELECT order_id, unnest(booked) AS e FROM lab_orders)
)
SELECT order_id, bill_type,
       (sum(revenue) FILTER (kind SIMILAR TO '(inn|oon)_payer'))::DECIMAL(28,2) AS payer_revenue,
       (sum(revenue) FILTER (kind SIMILAR TO '(inn|oon)_(patient|cash|flux)'))::DECIMAL(28,2) AS customer_revenue,
       (sum(revenue) FILTER (kind IN ('consignment', 'consignment_comp')))::DECIMAL(28,2) AS physician_revenue,
       (sum(revenue) FILTER (kind = 'self_pay'))::DECIMAL(28,2) AS self_pay_revenue,
       (sum(revenue) FILTER (kind SIMILAR TO '(inn|oon)_(payer|patient|cash|flux)|consignment(_comp)?|self_pay'))
           ::DECIMAL(28,2) AS recurring_revenue,
       (sum(revenue) FILTER (kind IN ('payer_trueup', 'patient_trueup')))::DECIMAL(28,2) AS trueups,
       (sum(revenue) FILTER (kind = 'adjustment'))::DECIMAL(28,2) AS adjustments,
       sum(revenue)::DECIMAL(28,2) AS booked_revenue,
       (count(entry) - count(DISTINCT (kind, rec_date, revenue)) FILTER (entry = 1))::INTEGER AS repeated_entries
FROM lab_orders LEFT JOIN entries USING (order_id)
GROUP BY order_id, bill_type
