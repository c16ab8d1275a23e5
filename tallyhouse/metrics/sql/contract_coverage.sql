-- Each payer's and product's stretches of equally many contracts, with their claims and cash.
WITH contracts AS (
    SELECT DISTINCT payer_id, product, start_date, end_date FROM reference_sheets
    WHERE sheet = 'contract' AND start_date IS NOT NULL AND (end_date IS NULL OR start_date < end_date)
),
borders AS (SELECT DISTINCT payer_id, product, unnest([start_date, end_date]) AS day FROM contracts),
counted AS (
    SELECT payer_id, product, day, count(*) FILTER (start_date <= day AND (end_date IS NULL OR day < end_date)) AS held
    FROM borders JOIN contracts USING (payer_id, product) WHERE day IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT * FROM counted QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY payer_id, product ORDER BY day)
),
timeline AS (SELECT *, lead(day) OVER (PARTITION BY payer_id, product ORDER BY day) - 1 AS end_date FROM changes),
remitted AS (SELECT order_id, sum(paid) AS paid FROM remittances WHERE duplicate_of_batch_id IS NULL GROUP BY ALL),
claims AS (SELECT * FROM lab_orders LEFT JOIN remitted USING (order_id) WHERE bill_type = 'in')
SELECT t.payer_id, t.product, day AS start_date, end_date,
       CASE WHEN held > 1 THEN 'overlap' WHEN held = 1 THEN 'covered' WHEN end_date IS NULL THEN 'lapsed'
            ELSE 'gap' END AS coverage,
       count(order_id) AS order_count, coalesce(sum(total_charges), 0)::DECIMAL(28,2) AS charges,
       coalesce(sum(paid), 0)::DECIMAL(28,2) AS paid
FROM timeline t
LEFT JOIN claims c ON c.payer_id = t.payer_id AND c.product = t.product
                  AND service_date BETWEEN day AND coalesce(end_date, DATE '9999-12-31')
GROUP BY ALL
