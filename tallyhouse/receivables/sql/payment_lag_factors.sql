-- The share of patient cash still unpaid at each horizon, from orders at least a year older.
-- uses: order_payments
WITH history AS (
    SELECT order_id, money_in, date_trunc('month', completed_at)::DATE AS completed_month,
           date_diff('month', date_trunc('month', completed_at), date_trunc('month', paid_at)) AS age
    FROM order_payments WHERE bill_type = 'in' AND completed_at IS NOT NULL
),
targets AS (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS horizon FROM (SELECT DISTINCT completed_month AS target_month FROM history))
SELECT target_month, horizon, count(DISTINCT order_id) AS history_orders,
       coalesce(sum(money_in) FILTER (age <= horizon + 1), 0)::DECIMAL(28,2) AS early_cash,
       coalesce(sum(money_in) FILTER (age <= 11), 0)::DECIMAL(28,2) AS final_cash,
       (final_cash - early_cash)::DOUBLE / nullif(final_cash, 0) AS lag_factor
FROM targets JOIN history ON completed_month + INTERVAL 12 MONTH <= target_month
GROUP BY target_month, horizon
