-- Tests created and completed per product and day, with the backlog.
WITH used AS (SELECT * FROM lab_orders WHERE NOT is_internal AND product IS NOT NULL),
grid AS (
    SELECT product,
           unnest(generate_series((SELECT min(created_at)::DATE FROM used), DATE '2019-04-15', INTERVAL 1 DAY))::DATE
               AS report_date
    FROM (SELECT DISTINCT product FROM used)
),
counted AS (
    SELECT *,
           (SELECT count(*) FROM used u WHERE u.product = g.product AND created_at::DATE = report_date) AS created,
           (SELECT count(*) FROM used u WHERE u.product = g.product AND completed_at::DATE = report_date) AS completed
    FROM grid g
)
SELECT *, created - completed AS net_created,
       (sum(created - completed) OVER (PARTITION BY product ORDER BY report_date))::BIGINT AS backlog
FROM counted
