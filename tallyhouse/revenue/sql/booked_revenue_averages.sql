-- The average of each booked revenue bucket by bill type and product.
-- uses: booked_revenue_by_order
SELECT bill_type, product, count(*) AS order_count, avg(COLUMNS('.*_revenue|trueups|adjustments')) AS 'avg_\0'
FROM booked_revenue_by_order JOIN (SELECT order_id, product FROM lab_orders) USING (order_id)
GROUP BY bill_type, product
