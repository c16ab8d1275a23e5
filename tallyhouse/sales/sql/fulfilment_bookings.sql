-- Shipped lines valued at their sales order's average rate.
WITH shipped AS (
    SELECT *, (SELECT sum(gross_amount)::DOUBLE / nullif(sum(item_count), 0) FROM erp_lines o
               WHERE o.transaction_type = 'Sales Order' AND o.item_count <> 0
                 AND o.sku = s.sku AND o.transaction_id = s.created_from_id) AS rate
    FROM erp_lines s
    WHERE transaction_type = 'Item Fulfillment' AND tran_status = 'Shipped' AND gl_account = 'finished_goods'
      AND left(sku, 4) NOT IN ('PKG-', 'QRN-') AND channel NOT IN ('Beta', 'Pre-Order', 'RMA', 'Marketing', 'Legacy')
)
SELECT erp_line_id, quarter(tran_date) || 'Q' || strftime(tran_date, '%y') AS quarter_label,
       CASE WHEN channel IN ('Reseller', 'Partnerships', 'Distributor') THEN 'Other Retail'
            WHEN channel IN ('Pro', 'Builder') THEN 'Pro' WHEN channel IN ('E-commerce', 'ISP') THEN channel
            ELSE 'Other' END AS channel_category,
       if(length(sku) = 7 AND sku[1] SIMILAR TO '[A-Za-z]' AND sku[6] = '1', sku[1:5] || '0' || sku[7], sku) AS original_sku,
       -item_count::BIGINT AS quantity, quantity * pack_size AS unit_count, rate, quantity * rate AS booked_amount
FROM shipped
