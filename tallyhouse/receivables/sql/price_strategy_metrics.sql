-- Cash lost by honouring estimates and gained by filing later.
-- uses: historical_patient_payments
WITH claims AS (
    SELECT order_id, DATE '2019-04-15' - invoiced_at::DATE AS age,
           estimates[1].allowed - estimates[1].out_of_pocket AS first_part,
           estimates[-1].allowed - estimates[-1].out_of_pocket AS last_part,
           (SELECT sum(paid) FROM remittances r WHERE r.order_id = o.order_id AND duplicate_of_batch_id IS NULL) AS remitted
    FROM lab_orders o WHERE claim_status IS NOT NULL
)
SELECT order_id,
       if(honor_comps > 0,
          expected_payment - paid * CASE WHEN age BETWEEN 91 AND 119 THEN 1.08 WHEN age > 60 THEN 1.15
                                         WHEN age > 30 THEN 1.4 ELSE 1 END,
          0)::DECIMAL(28,4) AS cash_loss,
       (0.5 * greatest(0, if(remitted IS NOT NULL AND last_part IS NOT NULL,
                             remitted - coalesce(first_part, 0),
                             coalesce(last_part, 0) - coalesce(first_part, 0))))::DECIMAL(28,4) AS cash_pickup
FROM claims LEFT JOIN historical_patient_payments USING (order_id)
