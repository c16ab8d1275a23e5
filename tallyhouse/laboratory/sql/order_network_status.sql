-- The network of every claim, and the start of its latest covering contract.
SELECT o.order_id, o.payer_id,
       CASE WHEN count(c.start_date) > 0 THEN 'INN' ELSE 'OON' END AS network,
       max(c.start_date) AS contract_start
FROM lab_orders o
LEFT JOIN (SELECT * FROM reference_sheets WHERE sheet = 'contract') c
  ON c.payer_id = o.payer_id AND c.product = o.product
 AND c.start_date <= o.service_date AND o.service_date < coalesce(c.end_date, 'infinity')
WHERE o.payer_id IS NOT NULL
GROUP BY ALL
