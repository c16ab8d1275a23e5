-- The funnel's movements from each month's end to the next snapshot date.
-- uses: opportunity_history
WITH periods AS (
    SELECT first_day::DATE - 1 AS opening, least(last_day(first_day), DATE '2019-04-15') AS period_end
    FROM generate_series(DATE '2000-01-01', DATE '2019-04-01', INTERVAL 1 MONTH) months (first_day)
),
moves AS (
    SELECT period_end, a.opportunity_id IS NULL AS is_new, a.stage AS from_stage, b.stage AS to_stage,
           coalesce(a.amount, 0) AS opened, coalesce(b.amount, 0) AS closed, b.close_date - a.close_date AS delay
    FROM periods
    JOIN opportunity_history b ON period_end BETWEEN b.start_date AND b.end_date
    LEFT JOIN opportunity_history a ON a.opportunity_id = b.opportunity_id AND opening BETWEEN a.start_date AND a.end_date
)
SELECT period_end, is_new, from_stage, to_stage, count(*) AS opportunity_count,
       sum(opened)::DECIMAL(28,2) AS opening_amount, sum(closed)::DECIMAL(28,2) AS closing_amount,
       sum(if(closed > opened, closed - opened, 0))::DECIMAL(28,2) AS raised,
       sum(if(closed < opened, closed - opened, 0))::DECIMAL(28,2) AS lowered,
       count(*) FILTER (delay > 0) AS slipped, count(*) FILTER (delay < 0) AS pulled_in
FROM moves
GROUP BY ALL
