-- Cash within each horizon, by week of completion.
-- uses: order_payments
WITH receipts AS (
    SELECT order_id, date_paid AS paid_on, paid AS amount FROM remittances WHERE duplicate_of_batch_id IS NULL
    UNION ALL
    SELECT order_id, paid_at::DATE, net_cash FROM order_payments
),
claims AS (
    SELECT order_id, completed_at::DATE AS completed_on, date_trunc('week', completed_at)::DATE AS completed_week,
           unnest([15, 30, 45, 60, 90, 120, 180, 365]) AS horizon
    FROM lab_orders WHERE bill_type = 'in' AND claim_status IS NOT NULL AND completed_at IS NOT NULL
),
yields AS (
    SELECT *, completed_on + horizon <= DATE '2019-04-15' AS is_eligible,
           (SELECT coalesce(sum(amount), 0) FROM receipts r
            WHERE r.order_id = c.order_id AND paid_on <= completed_on + horizon) AS received
    FROM claims c
)
SELECT completed_week, horizon, sum(received)::DECIMAL(28,2) AS cash, count(*) FILTER (is_eligible) AS eligible_claims,
       if(DATE '2019-04-15' > completed_week + horizon + 5, avg(received) FILTER (is_eligible), NULL) AS avg_cash
FROM yields
GROUP BY completed_week, horizon
