-- Revenue per completed order by product and month.
WITH entries AS (SELECT product, unnest(booked) AS e FROM lab_orders),
completion_days AS (
    SELECT product, completed_at::DATE AS completed_on, count(*) AS orders
    FROM lab_orders WHERE product IS NOT NULL AND completed_at IS NOT NULL GROUP BY ALL
),
valued AS (
    SELECT *, (SELECT coalesce(sum(e.revenue), 0) FROM entries x
               WHERE x.product = d.product AND e.rec_date = completed_on) AS booked
    FROM completion_days d
)
SELECT product, date_trunc('month', completed_on)::DATE AS completed_month, sum(orders)::BIGINT AS order_count,
       sum(booked)::DECIMAL(28,2) AS revenue, sum(DISTINCT booked)::DECIMAL(28,2) AS distinct_revenue,
       revenue::DOUBLE / order_count AS asp, distinct_revenue::DOUBLE / order_count AS legacy_asp
FROM valued
GROUP BY product, completed_month
