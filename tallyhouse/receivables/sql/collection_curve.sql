-- The running share collected by lag bucket, invoice tier and accuracy of the estimate.
-- uses: order_payments
WITH invoices AS (
    SELECT order_id, item_amount, [e.out_of_pocket FOR e IN estimates IF e.is_current][-1] AS estimated,
           CASE WHEN item_amount >= 500 THEN '500+' WHEN item_amount > 349 THEN '350-499'
                WHEN item_amount = 349 THEN '349' WHEN item_amount >= 100 THEN '100-348' ELSE '0-99' END AS tier,
           CASE WHEN claim_status = 'chose_cash' THEN 'Chose Cash'
                WHEN abs(item_amount - estimated) <= 25 THEN 'Accurate Estimate'
                WHEN item_amount < estimated THEN 'Over Estimate' ELSE 'Other' END AS accuracy
    FROM lab_orders
    WHERE bill_type = 'in' AND invoice_id IS NOT NULL AND invoiced_at IS NOT NULL AND item_amount >= 0
),
totals AS (SELECT tier, accuracy, sum(item_amount)::DECIMAL(28,2) AS invoiced FROM invoices GROUP BY ALL),
buckets AS (
    SELECT tier, accuracy, lag_bucket, sum(net_cash)::DECIMAL(28,2) AS paid
    FROM invoices
    JOIN (SELECT order_id, net_cash,
                 coalesce(list_max([edge FOR edge IN range(30, 301, 30) IF edge < lag_days]), 0)::INTEGER AS lag_bucket
          FROM order_payments WHERE net_cash IS NOT NULL) USING (order_id)
    GROUP BY ALL
)
SELECT tier, accuracy, lag_bucket, invoiced, paid,
       (sum(paid) OVER (PARTITION BY tier, accuracy ORDER BY lag_bucket))::DECIMAL(28,2) AS running_paid,
       running_paid::DOUBLE / nullif(invoiced, 0) AS running_share
FROM buckets JOIN totals USING (tier, accuracy)
