-- The revenue fact with one row per order.
-- uses: revenue_fact
WITH sums AS (
    SELECT order_id,
           sum(revenue) FILTER (revenue_type = 'inn_payer') AS inn_payer_revenue,
           sum(revenue) FILTER (revenue_type = 'oon_payer') AS oon_payer_revenue,
           sum(revenue) FILTER (revenue_type LIKE '%patient') AS patient_revenue,
           sum(revenue) FILTER (revenue_type LIKE '%cash') AS cash_revenue,
           sum(revenue) FILTER (revenue_type LIKE '%flux') AS flux_revenue,
           sum(revenue) FILTER (revenue_type = 'self_pay') AS self_pay_revenue,
           sum(revenue) FILTER (revenue_type = 'consignment') AS consignment_revenue,
           sum(revenue) FILTER (revenue_type = 'consignment_comp') AS comp_revenue,
           coalesce(sum(revenue) FILTER (revenue_type LIKE '%payer'), 0) AS insurance_revenue,
           coalesce(sum(revenue) FILTER (revenue_type NOT LIKE '%payer' AND aggregate_type <> 'Consignment'), 0)
               AS customer_revenue,
           coalesce(sum(revenue) FILTER (aggregate_type = 'Consignment'), 0) AS physician_revenue,
           coalesce(sum(revenue), 0) AS total_revenue
    FROM lab_orders LEFT JOIN revenue_fact USING (order_id)
    GROUP BY order_id
)
SELECT order_id, if(abs(COLUMNS('.*_revenue')) < 0.000001, 0, COLUMNS('.*_revenue')) FROM sums
