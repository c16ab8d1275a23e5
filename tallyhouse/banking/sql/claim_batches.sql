-- Original batches that pay at least one claim.
SELECT batch_id, min(trace_number) AS trace_number, min(date_paid) AS date_paid,
       coalesce(sum(paid) FILTER (order_id IS NOT NULL), 0)::DECIMAL(28,2) AS batch_paid,
       coalesce(sum(adjustment), 0)::DECIMAL(28,2) AS adjustments
FROM remittances
WHERE duplicate_of_batch_id IS NULL
GROUP BY batch_id
HAVING count(order_id) > 0
