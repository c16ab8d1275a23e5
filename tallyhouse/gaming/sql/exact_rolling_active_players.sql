-- The true counts that approx_rolling_active_players estimates.
-- uses: local_wagers, local_entries
WITH active AS (
    SELECT site, player_id, report_date AS active_on FROM local_wagers
    UNION
    SELECT site, player_id, report_date FROM local_entries WHERE kind = 'LOGIN'
),
calendar AS (
    SELECT site, unnest(generate_series(min(active_on), DATE '2019-04-15', INTERVAL 1 DAY))::DATE AS report_date
    FROM active GROUP BY site
)
SELECT c.site, report_date, count(DISTINCT player_id) FILTER (active_on > report_date - 7) AS active_7,
       count(DISTINCT player_id) AS active_30
FROM calendar c LEFT JOIN active a ON a.site = c.site AND active_on BETWEEN report_date - 29 AND report_date
GROUP BY c.site, report_date
