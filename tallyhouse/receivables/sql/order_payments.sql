-- Every order beside each unvoided payment on its invoice, or alone if there is none.
SELECT o.*, p.* EXCLUDE (invoice_id), paid_at::DATE - invoiced_at::DATE AS lag_days,
       if(pay_method IN ('cc', 'chck', 'et'), amount, NULL) AS money_in,
       if(pay_method IN ('cc', 'chck', 'et', 'ref'), amount, NULL) AS net_cash
FROM lab_orders o
LEFT JOIN (SELECT * FROM payments WHERE voided_by_payment_id IS NULL) p ON p.invoice_id = o.invoice_id
