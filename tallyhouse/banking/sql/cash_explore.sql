-- Deposits, cash and yields per payer, clinic, product and network.
-- uses: deposit_reconciliation, matched_transactions
WITH joined AS (
    SELECT payer_id, clinic_id, product, network, deposit_amount, variance, o.order_id, amount,
           d.deposit_date - completed_at::DATE AS lag_days,
           CASE WHEN claim_status IS NOT NULL THEN DATE '2019-04-15' - completed_at::DATE END AS claim_age,
           row_number() OVER (PARTITION BY payer_id, clinic_id, product, network, line_id) = 1 AS is_first
    FROM deposit_reconciliation d
    LEFT JOIN matched_transactions t USING (line_id)
    LEFT JOIN lab_orders o ON o.order_id = t.order_id
)
SELECT payer_id, clinic_id, product, network, count(*) FILTER (is_first) AS deposits,
       coalesce(sum(deposit_amount) FILTER (is_first), 0)::DECIMAL(28,2) AS deposit_total,
       coalesce(sum(variance) FILTER (is_first), 0)::DECIMAL(28,2) AS variance_total,
       count(DISTINCT order_id) AS order_count, coalesce(sum(amount), 0) AS cash,
       coalesce(sum(amount) FILTER (lag_days <= 30), 0) AS cash_30,
       coalesce(sum(amount) FILTER (lag_days <= 90), 0) AS cash_90,
       coalesce(sum(amount) FILTER (lag_days <= 365), 0) AS cash_365,
       sum(if(lag_days <= 30, amount, 0)) FILTER (claim_age >= 30) / count(DISTINCT order_id) FILTER (claim_age >= 30) AS yield_30,
       sum(if(lag_days <= 90, amount, 0)) FILTER (claim_age >= 90) / count(DISTINCT order_id) FILTER (claim_age >= 90) AS yield_90,
       sum(if(lag_days <= 365, amount, 0)) FILTER (claim_age >= 365) / count(DISTINCT order_id) FILTER (claim_age >= 365) AS yield_365
FROM joined
GROUP BY ALL
