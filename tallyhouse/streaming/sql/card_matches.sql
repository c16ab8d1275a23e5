-- Every card payment with its charges, once both feeds have arrived.
SELECT payment_id, if(count(c.line_id) > 0, 'matched', 'open') AS match_status, min(c.line_id) AS line_id,
       count(DISTINCT c.line_id) AS charge_count
FROM payments
LEFT JOIN (SELECT * FROM bank_lines WHERE feed = 'gateway' AND type_code = 'charge' AND recon_key <> '') c
  ON recon_key = replace(transaction_id, ' TANDEM', '') AND posted_at::DATE - paid_at::DATE BETWEEN 0 AND 7
WHERE pay_method = 'cc' AND voided_by_payment_id IS NULL
GROUP BY payment_id
