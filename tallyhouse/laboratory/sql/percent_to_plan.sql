-- Weekly completed volume against the forecast.
WITH weekly AS (
    SELECT date_trunc('week', completed_at)::DATE AS week_start, product, count(*) AS volume
    FROM lab_orders WHERE completed_at IS NOT NULL GROUP BY ALL
)
SELECT week_start, w.product, volume, max(amount) AS forecast,
       100 * volume / nullif(max(amount), 0)::DOUBLE AS percent_of_plan
FROM weekly w
JOIN reference_sheets f ON f.sheet = 'forecast' AND f.product = w.product AND f.start_date = week_start
GROUP BY week_start, w.product, volume
