-- Closed revenue, booked revenue and deposits on the days of three requests.
-- uses: revenue_fact, bank_feeds_consolidate
WITH requested AS (
    SELECT 'last_quarter' AS request_name, DATE '2019-01-01' + days::INT AS report_date FROM range(90) r (days)
    UNION ALL
    SELECT 'last_30_days', DATE '2019-04-15' - days::INT FROM range(30) r (days)
    UNION ALL
    SELECT 'month_ends', max(start_date) FROM reference_sheets
    WHERE sheet = 'business_day' AND start_date IS NOT NULL GROUP BY last_day(start_date)
),
closed AS (SELECT rec_date AS report_date, sum(revenue) AS accrued, count(DISTINCT order_id) AS orders FROM revenue_fact GROUP BY ALL),
posted AS (
    SELECT entry.rec_date AS report_date, sum(entry.revenue) AS entered
    FROM (SELECT unnest(booked) AS entry FROM lab_orders) GROUP BY ALL
),
banked AS (SELECT deposit_date AS report_date, count(*) AS lines, sum(deposit_amount) AS money FROM bank_feeds_consolidate GROUP BY ALL)
SELECT request_name, report_date, coalesce(accrued, 0) AS closed_revenue, coalesce(orders, 0) AS closed_orders,
       coalesce(entered, 0)::DECIMAL(28,2) AS booked_revenue, coalesce(lines, 0) AS deposits,
       coalesce(money, 0)::DECIMAL(28,2) AS deposit_total
FROM requested LEFT JOIN closed USING (report_date) LEFT JOIN posted USING (report_date) LEFT JOIN banked USING (report_date)
