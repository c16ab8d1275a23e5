-- Card transactions whose payout arrived, with refunds merged.
-- uses: dated_bank_lines
WITH paid_out AS (
    SELECT * FROM dated_bank_lines
    WHERE feed = 'gateway' AND type_code <> 'transfer'
      AND transfer_id IN (SELECT transfer_id FROM bank_lines WHERE feed = 'bank')
)
SELECT line_id, transfer_id, recon_key, deposit_date, if(type_code = 'charge', 'Payment', 'Other') AS direction,
       coalesce(amount, 0)::DECIMAL(28,2) AS deposit_amount, coalesce(fee, 0)::DECIMAL(28,2) AS fee
FROM paid_out WHERE type_code <> 'refund'
UNION ALL
SELECT min(line_id), transfer_id, recon_key, deposit_date, 'Refund',
       coalesce(sum(amount), 0)::DECIMAL(28,2), coalesce(sum(fee), 0)::DECIMAL(28,2)
FROM paid_out WHERE type_code = 'refund'
GROUP BY transfer_id, recon_key, deposit_date
