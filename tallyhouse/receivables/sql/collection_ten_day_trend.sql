-- Payments by ten-day band since the invoice.
-- uses: order_payments
WITH pairs AS (
    SELECT net_cash,
           coalesce((sum(net_cash) OVER (PARTITION BY order_id))::DOUBLE / nullif(item_amount, 0), 0) AS paid_share,
           (CASE WHEN lag_days BETWEEN 0 AND 10 THEN 0 WHEN lag_days BETWEEN 11 AND 210 THEN ceil(lag_days / 10) - 1
                 ELSE -1 END)::INTEGER AS band
    FROM order_payments
    WHERE bill_type IN ('in', 'cc') AND invoiced_at IS NOT NULL AND net_cash IS NOT NULL
)
SELECT band, count(*) AS payment_count, sum(net_cash)::DECIMAL(28,2) AS paid, avg(paid_share) AS avg_paid_share,
       paid::DOUBLE / (SELECT nullif(sum(item_amount), 0) FROM lab_orders
                       WHERE bill_type IN ('in', 'cc') AND invoice_id IS NOT NULL AND invoiced_at IS NOT NULL)
           AS share_of_invoiced
FROM pairs
GROUP BY band
