-- What patient_payment_model learns from and is tested on.
-- uses: order_payments
SELECT order_id,
       CASE WHEN invoiced_at < '2018-07-01' THEN 'train' WHEN invoiced_at < '2018-12-16' THEN 'test' ELSE 'open' END
           AS data_split,
       CASE WHEN data_split <> 'open'
            THEN greatest(0, least(1, coalesce(sum(money_in) FILTER (lag_days <= 120), 0)::DOUBLE / item_amount))
       END AS actual_share
FROM order_payments
WHERE bill_type = 'in' AND invoice_id IS NOT NULL AND invoiced_at IS NOT NULL AND item_amount > 0
GROUP BY order_id, invoiced_at, item_amount
