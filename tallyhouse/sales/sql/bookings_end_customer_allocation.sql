-- Bookings divided among end customers by their share of installed units.
-- uses: fulfilment_bookings
WITH listed AS (SELECT transaction_id, sku, customer_code, unnest(units) AS u FROM erp_lines),
owned AS (
    SELECT transaction_id, sku, u.serial, coalesce(nullif(u.end_customer, ''), customer_code) AS end_customer,
           count(DISTINCT u.serial) OVER (PARTITION BY transaction_id, sku) AS pool_size
    FROM listed WHERE u.serial IS NOT NULL
),
resold AS (SELECT DISTINCT transaction_id FROM listed WHERE u.end_customer IS NOT NULL),
shares AS (
    SELECT erp_line_id, end_customer, count(DISTINCT serial) / pool_size AS allocation
    FROM erp_lines JOIN resold USING (transaction_id) JOIN owned USING (transaction_id, sku)
    WHERE end_customer IS NOT NULL
    GROUP BY erp_line_id, end_customer, pool_size
    UNION ALL
    SELECT erp_line_id, NULL, 1 FROM erp_lines ANTI JOIN resold USING (transaction_id)
)
SELECT erp_line_id, end_customer, quarter_label, channel_category, allocation, quantity * allocation AS quantity,
       unit_count * allocation AS unit_count, booked_amount * allocation AS booked_amount
FROM fulfilment_bookings JOIN shares USING (erp_line_id)
