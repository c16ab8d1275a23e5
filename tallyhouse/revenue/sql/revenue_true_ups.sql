-- Per order and party, closed against posted revenue, where they differ by a cent or more.
-- uses: revenue_fact
WITH entries AS (
    SELECT order_id, revenue_type AS kind, revenue AS closed, 0 AS posted FROM revenue_fact
    UNION ALL
    SELECT order_id, e.revenue_type, 0, coalesce(e.revenue, 0) FROM (SELECT order_id, unnest(booked) AS e FROM lab_orders)
)
SELECT order_id,
       CASE WHEN kind SIMILAR TO '(inn|oon)_payer|payer_trueup' THEN 'payer_trueup'
            WHEN kind SIMILAR TO '(inn|oon)_(patient|cash|flux)|self_pay|patient_trueup' THEN 'patient_trueup'
            ELSE 'adjustment' END AS revenue_type,
       round(coalesce(sum(closed), 0)::DECIMAL(28,6), 2)::DECIMAL(28,2) AS accrued, sum(posted)::DECIMAL(28,2) AS booked,
       (accrued - booked)::DECIMAL(28,2) AS true_up
FROM entries
GROUP BY order_id, revenue_type
HAVING true_up <> 0
