-- Percentiles of the days that insurers take to pay.
WITH lags AS (
    SELECT o.payer_id, product, count(*) AS line_count,
           list_sort(list((date_paid - completed_at::DATE)::INTEGER)) AS ordered
    FROM remittances JOIN lab_orders o USING (order_id)
    WHERE duplicate_of_batch_id IS NULL AND paid > 0 AND date_paid IS NOT NULL AND completed_at IS NOT NULL
    GROUP BY o.payer_id, product
)
SELECT payer_id, product, line_count,
       ordered[(50 * line_count + 99) // 100] AS p50,
       ordered[(90 * line_count + 99) // 100] AS p90,
       ordered[(99 * line_count + 99) // 100] AS p99
FROM lags
