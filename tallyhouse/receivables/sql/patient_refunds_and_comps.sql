-- Daily postings per order and pay method.
-- uses: networked_orders
SELECT order_id, pay_method, paid_at::DATE AS transaction_date,
       year(paid_at) || ' - Q' || quarter(paid_at) AS quarter_label, sum(amount)::DECIMAL(28,2) AS amount,
       if(bill_type IS NULL OR bill_type IN ('cc', 'cnsmt'), NULL, network) AS network
FROM networked_orders JOIN payments USING (invoice_id)
WHERE voided_by_payment_id IS NULL
  AND (pay_method IN ('cc', 'chck', 'et', 'ref', 'transfer')
       OR (pay_method = 'comp' AND NOT regexp_matches(transaction_id, 'COMP_CANC|COMP CANCEL|CANCELED REF|CANCELED_REF')))
GROUP BY ALL
