-- Each booked entry with the first audit check that it fails.
WITH entries AS (
    SELECT order_id, completed_at, generate_subscripts(booked, 1)::INTEGER AS entry_no, unnest(booked) AS e
    FROM lab_orders
),
typed AS (
    SELECT *, CASE WHEN starts_with(e.revenue_type, 'inn_') THEN 'INN' WHEN starts_with(e.revenue_type, 'oon_') THEN 'OON'
                   WHEN starts_with(e.revenue_type, 'consignment') THEN 'Consignment'
                   WHEN e.revenue_type = 'self_pay' THEN 'CC' END AS aggregate_type,
           coalesce(sum(e.revenue) OVER (PARTITION BY order_id), 0)::DECIMAL(28,2) AS order_total
    FROM entries
)
SELECT order_id, entry_no, aggregate_type, order_total,
       CASE WHEN aggregate_type <> 'INN' AND order_total > 1500 THEN '>$1.5k'
            WHEN e.revenue < 0 AND e.revenue_type NOT IN ('consignment_comp', 'inn_flux', 'oon_flux') THEN '<$0'
            WHEN aggregate_type IN ('INN', 'Consignment') AND completed_at IS NOT NULL AND order_total = 0
                THEN 'Completed No Revenue'
            WHEN count(DISTINCT aggregate_type) OVER (PARTITION BY order_id) > 1 THEN 'Multiple Types'
            WHEN aggregate_type IN ('INN', 'Consignment') AND e.rec_date <> completed_at::DATE
                THEN 'INN/CNSMT Rev Rec Date'
       END AS check_failure
FROM typed
