-- Every order's booked revenue, cash and open balance.
-- uses: order_level_payments
WITH posted AS (
    SELECT order_id, count(entry) AS entries, sum(entry.revenue) AS revenue,
           min(entry.rec_date) AS first_rec_date, max(entry.rec_date) AS last_rec_date
    FROM (SELECT order_id, unnest(booked) AS entry FROM lab_orders)
    GROUP BY ALL
)
SELECT order_id, barcode, coalesce(entries, 0) AS entry_count, coalesce(revenue, 0)::DECIMAL(28,2) AS booked_revenue,
       first_rec_date, last_rec_date, coalesce(patient_paid + physician_paid + insurer_paid, 0) AS cash,
       booked_revenue - cash AS open_balance
FROM lab_orders LEFT JOIN posted USING (order_id) LEFT JOIN order_level_payments USING (order_id)
