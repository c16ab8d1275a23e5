-- Completed insured orders with their network, pool and segment.
-- uses: networked_orders
SELECT * REPLACE (nullif(plan_type, '') AS plan_type, nullif(plan_name, '') AS plan_name),
       date_trunc('month', completed_at)::DATE AS completed_month,
       CASE WHEN claim_status IN ('chose_cash', 'max_oop') THEN 'cash'
            WHEN claim_status = 'chose_consignment' AND network = 'INN' THEN 'cash'
            ELSE 'claim' END AS pool
FROM networked_orders
WHERE bill_type = 'in' AND completed_at IS NOT NULL AND claim_status IS NOT NULL
