-- Every order with the network that it falls in.
SELECT o.*,
       CASE WHEN EXISTS (
           SELECT 1 FROM reference_sheets c
           WHERE c.sheet = 'contract' AND c.payer_id = o.payer_id AND c.product = o.product
             AND c.start_date <= o.service_date AND (c.end_date IS NULL OR o.service_date < c.end_date)
       ) THEN 'INN' ELSE 'OON' END AS network
FROM lab_orders o
