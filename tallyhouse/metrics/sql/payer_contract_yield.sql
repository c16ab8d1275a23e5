-- Claims, charges and insurer cash by payer, product and the start of the contract in force, at every depth.
WITH covered AS (
    SELECT depth, if(depth >= 1, o.payer_id, NULL) AS payer, if(depth >= 2, o.product, NULL) AS test,
           if(depth = 3, start_date, NULL) AS since, total_charges, cash,
           if(start_date IS NULL, NULL, (c.payer_id, c.product, start_date, end_date)) AS contract,
           row_number() OVER (PARTITION BY depth, since, order_id) = 1 AS is_first
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM lab_orders WHERE bill_type = 'in') o
    LEFT JOIN (SELECT order_id, sum(paid) AS cash FROM remittances WHERE duplicate_of_batch_id IS NULL GROUP BY ALL) USING (order_id)
    LEFT JOIN (SELECT * FROM reference_sheets WHERE sheet = 'contract') c
           ON c.payer_id = o.payer_id AND c.product = o.product
          AND start_date <= service_date AND service_date < coalesce(end_date, 'infinity')
)
SELECT depth, payer AS payer_id, test AS product, since AS contract_start, count(DISTINCT contract) AS contract_count,
       count(*) FILTER (is_first) AS order_count,
       coalesce(sum(total_charges) FILTER (is_first), 0)::DECIMAL(28,2) AS charges,
       coalesce(sum(cash) FILTER (is_first), 0)::DECIMAL(28,2) AS paid,
       (((paid * 100)::HUGEINT * 100000000 // nullif(charges * 100, 0)::HUGEINT)::DECIMAL(29,0) * 0.00000001)::DECIMAL(38,8) AS paid_percent
FROM covered
GROUP BY depth, payer, test, since
