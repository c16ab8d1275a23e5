-- Out-of-network and self-pay receipts, at the later of completion and payment.
-- uses: networked_orders
WITH done AS (SELECT * FROM networked_orders WHERE barcode IS NOT NULL AND completed_at IS NOT NULL),
receipts AS (
    SELECT order_id, if(pay_method = 'non', 'insurer_non_payment', 'oon_insurer') AS revenue_type,
           greatest(completed_at::DATE, date_paid) AS rec_date, paid AS amount
    FROM done JOIN remittances USING (order_id)
    WHERE bill_type = 'in' AND network = 'OON' AND date_paid IS NOT NULL AND duplicate_of_batch_id IS NULL
    UNION ALL
    SELECT order_id, if(bill_type = 'cc', 'card_customer', 'oon_customer'), greatest(completed_at, paid_at)::DATE, amount
    FROM done JOIN payments USING (invoice_id)
    WHERE (bill_type = 'cc' OR (bill_type = 'in' AND network = 'OON'))
      AND voided_by_payment_id IS NULL AND pay_method IN ('cc', 'chck', 'et', 'ref')
)
SELECT order_id, revenue_type, rec_date, sum(amount)::DECIMAL(28,2) AS revenue
FROM receipts GROUP BY ALL HAVING sum(amount) <> 0
