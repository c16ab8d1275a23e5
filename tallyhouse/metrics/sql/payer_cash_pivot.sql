-- Insurer cash by payer, product and pay method at every depth, with three years side by side.
WITH joined AS (
    SELECT depth, if(depth >= 1, o.payer_id, NULL) AS payer, if(depth >= 2, product, NULL) AS test,
           if(depth = 3, pay_method, NULL) AS method, o.order_id, total_charges, batch_id,
           coalesce(paid, 0) AS amount, year(date_paid) AS paid_in,
           row_number() OVER (PARTITION BY depth, method, o.order_id) = 1 AS is_first
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM lab_orders) o
    LEFT JOIN (SELECT * FROM remittances WHERE duplicate_of_batch_id IS NULL) r ON r.order_id = o.order_id
),
totals AS (
    SELECT depth, payer AS payer_id, test AS product, method AS pay_method,
           count(DISTINCT order_id) AS order_count, count(DISTINCT batch_id) AS batch_count,
           coalesce(sum(total_charges) FILTER (is_first), 0)::DECIMAL(28,2) AS charges, sum(amount)::DECIMAL(28,2) AS paid,
           (sum(amount) FILTER (paid_in = 2017))::DECIMAL(28,2) AS paid_2017,
           (sum(amount) FILTER (paid_in = 2018))::DECIMAL(28,2) AS paid_2018,
           (sum(amount) FILTER (paid_in = 2019))::DECIMAL(28,2) AS paid_2019,
           count(DISTINCT order_id) FILTER (paid_in = 2017) AS order_count_2017,
           count(DISTINCT order_id) FILTER (paid_in = 2018) AS order_count_2018,
           count(DISTINCT order_id) FILTER (paid_in = 2019) AS order_count_2019
    FROM joined
    GROUP BY ALL
),
rounded AS (
    SELECT *, (abs(paid) * 2000000 + abs(charges) * 100)::HUGEINT // nullif(abs(charges) * 200, 0)::HUGEINT AS points
    FROM totals
)
SELECT * EXCLUDE (points),
       if(points > 0 AND sign(paid) != sign(charges), '-', '') || points // 100 || '.' || lpad((points % 100)::TEXT, 2, '0') || '%' AS paid_percent
FROM rounded
