-- Totals of every original batch that paid anything.
WITH batches AS (
    SELECT batch_id, min(trace_number) AS trace_number, min(date_paid) AS date_paid,
           count(order_id) AS claim_lines, count(DISTINCT order_id) AS order_count,
           coalesce(sum(paid) FILTER (order_id IS NOT NULL), 0)::DECIMAL(28,2) AS paid,
           coalesce(sum(adjustment), 0)::DECIMAL(28,2) AS adjustments,
           coalesce(nullif(max(adjustment), 0), min(adjustment)) AS main_adjustment
    FROM remittances WHERE duplicate_of_batch_id IS NULL GROUP BY batch_id
)
SELECT * EXCLUDE (main_adjustment), (paid - adjustments)::DECIMAL(28,2) AS net, main_adjustment
FROM batches WHERE paid <> 0
