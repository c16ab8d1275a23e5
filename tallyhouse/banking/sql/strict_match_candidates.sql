-- The pairs among which one_to_one_deposit_match chooses, in the order of its ranking columns.
-- uses: dated_bank_lines
WITH batches AS (
    SELECT batch_id, min(trace_number) AS trace_number, min(date_paid) AS date_paid,
           coalesce(sum(paid) FILTER (order_id IS NOT NULL), 0) - coalesce(sum(adjustment), 0) AS net
    FROM remittances WHERE duplicate_of_batch_id IS NULL GROUP BY batch_id
)
SELECT abs(amount - net) AS amount_gap, abs(deposit_date - date_paid) AS day_gap, line_id, batch_id
FROM dated_bank_lines JOIN batches ON nullif(ltrim(right(recon_key, 8), '0'), '') = ltrim(right(trace_number, 8), '0')
WHERE feed <> 'gateway' AND amount <> 0 AND amount_gap < 5 AND day_gap < 60
