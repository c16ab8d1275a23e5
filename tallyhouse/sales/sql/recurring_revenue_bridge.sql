-- How yearly recurring revenue moved to each month's end and to today, by cohort and in all.
-- uses: real_subscriptions
WITH paying AS (
    SELECT user_id, created_on, ended_on, price_cents * 0.01 * if(plan_code = 'annual', 1, 12) AS revenue
    FROM real_subscriptions
    WHERE plan_code <> 'free' AND price_cents > 0 AND (is_live OR ended_on > created_on)
),
days AS (SELECT unnest(generate_series(min(created_on), DATE '2019-04-15', INTERVAL 1 DAY))::DATE AS day FROM paying),
users AS (SELECT user_id, min(created_on) AS first_day FROM paying GROUP BY ALL),
held AS (
    SELECT u.user_id, date_trunc('quarter', first_day)::DATE AS cohort, day AS period_end,
           sum(if(created_on <= day AND (ended_on IS NULL OR day < ended_on), revenue, 0)) AS closing
    FROM users u JOIN days ON first_day <= day JOIN paying p ON p.user_id = u.user_id
    WHERE day IN (last_day(day), DATE '2019-04-15')
    GROUP BY ALL
),
moves AS (SELECT *, lag(closing) OVER (PARTITION BY user_id ORDER BY period_end) AS opening FROM held)
SELECT period_end, cohort, count(*) FILTER (opening > 0) AS opening_users, count(*) FILTER (closing > 0) AS closing_users,
       coalesce(sum(opening), 0)::DECIMAL(28,2) AS opening_revenue,
       sum(if(opening IS NULL, closing, 0))::DECIMAL(28,2) AS "new",
       sum(if(opening = 0, closing, 0))::DECIMAL(28,2) AS reactivated,
       sum(if(closing = 0, -opening, 0))::DECIMAL(28,2) AS churned,
       sum(if(opening > 0 AND closing > opening, closing - opening, 0))::DECIMAL(28,2) AS expanded,
       sum(if(closing > 0 AND closing < opening, closing - opening, 0))::DECIMAL(28,2) AS contracted,
       sum(closing)::DECIMAL(28,2) AS closing_revenue,
       sum(least(opening, closing)) FILTER (opening > 0)::DOUBLE / opening_revenue::DOUBLE AS gross_retention,
       sum(closing) FILTER (opening > 0)::DOUBLE / opening_revenue::DOUBLE AS net_retention
FROM moves
WHERE opening > 0 OR closing > 0
GROUP BY period_end, ROLLUP (cohort)
