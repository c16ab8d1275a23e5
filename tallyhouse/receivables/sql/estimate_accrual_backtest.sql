-- Estimated, closed and collected revenue per payer, product and month, with the mean errors.
-- uses: estimate_accruals, revenue_by_order, order_level_payments
WITH outcomes AS (
    SELECT e.*, payer_id, product, completed_at, total_revenue, coalesce(patient_paid + insurer_paid, 0) AS cash
    FROM lab_orders JOIN estimate_accruals e USING (order_id) JOIN revenue_by_order USING (order_id)
    LEFT JOIN order_level_payments USING (order_id)
    WHERE order_status <> 'canceled' AND pay_class IN ('Insurance', 'Cash')
)
SELECT payer_id, product, date_trunc('month', completed_at)::DATE AS completed_month, count(*) AS order_count,
       coalesce(sum(payer_amount), 0)::DECIMAL(28,2) AS payer_amount, coalesce(sum(patient_expected), 0) AS patient_expected,
       coalesce(sum(cash_expected), 0) AS cash_expected, sum(estimated_revenue) AS estimated_revenue,
       sum(total_revenue) AS closed_revenue, sum(cash) AS collected,
       avg(abs(outcomes.estimated_revenue - cash)) AS estimate_error, avg(abs(total_revenue - cash)) AS close_error
FROM outcomes
GROUP BY ALL
