-- Monthly and cumulative closed revenue by aggregate type and product.
-- uses: revenue_fact
WITH months AS (
    SELECT date_trunc('month', rec_date)::DATE AS rec_month, aggregate_type, product, sum(revenue) AS revenue,
           count(DISTINCT order_id) AS order_count
    FROM revenue_fact JOIN lab_orders USING (order_id) GROUP BY ALL
)
SELECT *, revenue / order_count AS revenue_per_order,
       sum(revenue) OVER (PARTITION BY aggregate_type, product ORDER BY rec_month) AS cumulative_revenue
FROM months
