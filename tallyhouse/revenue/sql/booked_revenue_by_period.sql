-- Posted revenue per period of recognition and type, at five grains.
WITH entries AS (SELECT order_id, unnest(booked) AS e FROM lab_orders)
SELECT grain, date_trunc(unit, e.rec_date)::DATE AS period_start, e.revenue_type AS revenue_type,
       CASE WHEN e.revenue_type IN ('payer_trueup', 'patient_trueup', 'adjustment') THEN e.revenue_type
            WHEN e.revenue_type IS NOT NULL THEN 'Recurring Revenue' END AS booked_type,
       coalesce(sum(e.revenue), 0)::DECIMAL(28,2) AS revenue, count(*) AS entry_count,
       count(DISTINCT order_id || '|' || e.rec_date || '|' || e.revenue || '|' || e.revenue_type) AS distinct_entries,
       count(DISTINCT order_id) AS order_count
FROM entries,
     (VALUES ('date', 'day'), ('week', 'week'), ('month', 'month'), ('quarter', 'quarter'), ('year', 'year')) grains (grain, unit)
WHERE e IS NOT NULL
GROUP BY ALL
