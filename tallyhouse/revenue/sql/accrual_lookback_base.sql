-- Charges and the cash known at six horizons, per segment and month.
-- uses: completed_claims
WITH per_order AS (
    SELECT c.*,
           (SELECT sum(paid) FROM remittances r
            WHERE r.order_id = c.order_id AND duplicate_of_batch_id IS NULL
              AND date_trunc('month', date_paid) <= completed_month + to_months(horizon + 1)) AS from_payer,
           (SELECT sum(amount) FROM payments p
            WHERE p.invoice_id = c.invoice_id AND voided_by_payment_id IS NULL AND pay_method IN ('cc', 'chck', 'et')
              AND date_trunc('month', paid_at) <= completed_month + to_months(horizon + 1)) AS from_patient
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS horizon FROM completed_claims) c
    WHERE network = 'INN' OR claim_status NOT IN ('canceled', 'chose_consignment')
)
SELECT network, pool, completed_month, product, panel, payer_id, plan_type, plan_name, horizon,
       count(*) AS order_count,
       coalesce(sum(total_charges), 0)::DECIMAL(28,2) AS charges,
       coalesce(sum(from_payer), 0)::DECIMAL(28,2) AS payer_paid,
       coalesce(sum(from_patient), 0)::DECIMAL(28,2) AS patient_paid
FROM per_order
GROUP BY ALL
