-- The parts of each order's open balance. If the oldest revenue is settled first, the balance lies on the newest.
-- uses: order_receivables
WITH days AS (
    SELECT order_id, entry.rec_date, sum(entry.revenue) AS earned
    FROM (SELECT order_id, unnest(booked) AS entry FROM lab_orders)
    GROUP BY ALL HAVING earned > 0
),
stacked AS (
    SELECT *, sum(earned) OVER (PARTITION BY order_id ORDER BY rec_date DESC NULLS LAST) - earned AS newer FROM days
),
totals AS (SELECT order_id, sum(earned) AS earned FROM days GROUP BY ALL),
items AS (
    SELECT order_id, 'revenue' AS kind, rec_date, least(earned::DOUBLE, open_balance - newer) AS size
    FROM stacked JOIN order_receivables USING (order_id)
    UNION ALL
    SELECT order_id, 'refund', NULL, open_balance - coalesce(earned, 0)
    FROM order_receivables LEFT JOIN totals USING (order_id)
    UNION ALL
    SELECT order_id, 'credit', NULL, -open_balance FROM order_receivables
)
SELECT order_id, bill_type, product, payer_id, clinic_id, kind, rec_date,
       if(kind = 'credit', -size, size) AS open_amount, (DATE '2019-04-15' - rec_date)::INTEGER AS age_days
FROM items JOIN lab_orders USING (order_id)
WHERE size >= 1e-6
