-- Payments from the frozen copy before 2018 and from the live table since.
SELECT payment_id, if(paid_at < TIMESTAMP '2018-01-01', 'frozen', 'live') AS origin, paid_at::DATE AS paid_date, amount,
       (SELECT count(*) FROM lab_orders o WHERE o.invoice_id = p.invoice_id) AS order_count
FROM payments p
WHERE paid_at >= TIMESTAMP '2018-01-01' OR loaded_at < TIMESTAMP '2018-01-05'
