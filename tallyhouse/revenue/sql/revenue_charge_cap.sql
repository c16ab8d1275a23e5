-- Booked revenue in excess of a claim's charges.
-- uses: networked_orders
WITH entries AS (
    SELECT order_id, network, coalesce(total_charges, 0)::DECIMAL(28,2) AS charges, unnest(booked) AS e
    FROM networked_orders WHERE claim_status NOT IN ('chose_cash', 'max_oop', 'chose_consignment')
)
SELECT order_id, e.rec_date AS rec_date, charges, coalesce(sum(e.revenue), 0)::DECIMAL(28,2) AS total_revenue,
       (charges - total_revenue)::DECIMAL(28,2) AS overage, network || ' Charge Cap Adjustment' AS adjustment_type
FROM entries
WHERE e.revenue_type IN ('inn_payer', 'inn_patient', 'inn_flux', 'oon_payer', 'oon_patient', 'oon_flux')
GROUP BY order_id, e.rec_date, charges, network
HAVING total_revenue > charges
