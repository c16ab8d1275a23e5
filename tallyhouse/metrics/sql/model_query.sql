-- Finished and open orders by month, region and segment.
SELECT date_trunc('month', o_orderdate)::DATE AS order_month, r_name AS region_name, c_mktsegment AS segment,
       count(*) AS order_count, count(DISTINCT o_custkey) AS customer_count,
       coalesce(sum(o_totalprice), 0) AS revenue, avg(o_totalprice) AS avg_price,
       count(*) FILTER (lower(o_orderpriority) = '1-urgent') AS urgent_orders,
       revenue / nullif(customer_count, 0) AS revenue_per_customer
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
WHERE lower(o_orderstatus) IN ('f', 'o')
GROUP BY order_month, region_name, segment
