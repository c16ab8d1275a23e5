-- Deposits and the insurer batches that match at their first successful step.
-- uses: open_deposits, claim_batches
WITH deposit_keys AS (
    SELECT line_id, amount, deposit_date, unnest([1, 2, 3, 4, 5, 6]) AS match_step,
           unnest([t, ltrim(right(t, 8), '0'), t, t, t, t]) AS match_key
    FROM (SELECT *, ltrim(recon_key, '0') AS t FROM open_deposits WHERE amount <> 0)
),
batch_keys AS (
    SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS match_step,
           unnest([
               ltrim(trace_number, '0'),
               ltrim(right(trace_number, 8), '0'),
               ltrim(replace(trace_number, ' ', ''), '0'),
               regexp_replace(trace_number, '^[^-]*-', ''),
               left(trace_number, 16),
               left(trace_number, 8)
           ]) AS match_key
    FROM claim_batches
)
SELECT line_id, batch_id, match_step, amount AS deposit_amount, batch_paid, adjustments
FROM deposit_keys JOIN batch_keys USING (match_step, match_key)
WHERE match_key <> ''
  AND abs(amount + if(match_step <= 2, adjustments, 0) - batch_paid) < 5
  AND abs(deposit_date - date_paid) < if(match_step = 2, 60, 30)
QUALIFY match_step = min(match_step) OVER (PARTITION BY line_id)
