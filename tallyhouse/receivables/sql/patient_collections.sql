-- Cash, write-offs and open balance of every patient invoice.
-- uses: order_payments
SELECT order_id, item_amount AS invoice_amount,
       CASE WHEN item_amount >= 750 THEN '750+' WHEN item_amount >= 500 THEN '500-749'
            WHEN item_amount >= 349 THEN '350-499' WHEN item_amount > 0 THEN '1-349'
            WHEN item_amount = 0 THEN '0' ELSE 'none' END AS tier,
       coalesce(sum(net_cash), 0)::DECIMAL(28,2) AS collected,
       coalesce(sum(amount) FILTER (pay_method = 'comp'), 0)::DECIMAL(28,2) AS comps,
       coalesce(sum(net_cash) FILTER (lag_days <= 30), 0)::DECIMAL(28,2) AS paid_30,
       coalesce(sum(net_cash) FILTER (lag_days <= 60), 0)::DECIMAL(28,2) AS paid_60,
       coalesce(sum(net_cash) FILTER (lag_days <= 90), 0)::DECIMAL(28,2) AS paid_90,
       coalesce(sum(net_cash) FILTER (lag_days <= 120), 0)::DECIMAL(28,2) AS paid_120,
       (coalesce(item_amount, 0) - collected - comps)::DECIMAL(28,2) AS outstanding
FROM order_payments
WHERE bill_type IN ('in', 'cc') AND invoice_id IS NOT NULL
GROUP BY order_id, item_amount
