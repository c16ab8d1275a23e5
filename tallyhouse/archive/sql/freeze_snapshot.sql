-- Row counts and totals of the finance tables as of two dates.
WITH source_rows AS (
    SELECT 'lab_orders' AS table_name, created_at::DATE AS known_on, total_charges AS amount FROM lab_orders
    UNION ALL SELECT 'payments', loaded_at::DATE, amount FROM payments
    UNION ALL SELECT 'remittances', recorded_at::DATE, paid FROM remittances WHERE duplicate_of_batch_id IS NULL
    UNION ALL SELECT 'reference_sheets', DATE '-infinity', amount FROM reference_sheets
),
copies AS (
    SELECT as_of, unnest(['lab_orders', 'payments', 'remittances', 'reference_sheets']) AS table_name
    FROM (VALUES (DATE '2018-06-30'), (DATE '2018-12-31')) dates (as_of)
)
SELECT as_of, c.table_name, count(known_on) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_total
FROM copies c LEFT JOIN source_rows r ON r.table_name = c.table_name AND known_on <= as_of
GROUP BY as_of, c.table_name
