-- Deposits without a trace number and the batches of their exact amount.
-- uses: dated_bank_lines
WITH batches AS (
    SELECT batch_id, min(date_paid) AS date_paid, coalesce(sum(paid), 0) - coalesce(sum(adjustment), 0) AS net
    FROM remittances WHERE duplicate_of_batch_id IS NULL GROUP BY batch_id
)
SELECT line_id, batch_id, amount AS deposit_amount, (deposit_date - date_paid)::INTEGER AS day_gap,
       count(*) OVER (PARTITION BY line_id) AS candidates
FROM dated_bank_lines JOIN batches ON amount = net
WHERE type_code = '165' AND year(deposit_date) > 2016 AND coalesce(recon_key, '') = ''
  AND amount <> 0 AND abs(deposit_date - date_paid) < 5
