-- The twenty insurers that paid most.
WITH paid AS (SELECT order_id, sum(paid) AS amount FROM remittances WHERE duplicate_of_batch_id IS NULL GROUP BY ALL),
payers AS (
    SELECT payer_id, count(*) AS order_count, coalesce(sum(total_charges), 0)::DECIMAL(28,2) AS charges,
           coalesce(sum(amount), 0)::DECIMAL(28,2) AS insurer_paid
    FROM lab_orders LEFT JOIN paid USING (order_id) WHERE payer_id IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER ranking)::INTEGER AS row_no, *, (sum(insurer_paid) OVER ranking)::DECIMAL(28,2) AS running_paid,
       insurer_paid::DOUBLE / nullif(sum(insurer_paid) OVER (), 0) AS share_of_total
FROM payers
WINDOW ranking AS (ORDER BY insurer_paid DESC, payer_id)
QUALIFY row_no <= 20
