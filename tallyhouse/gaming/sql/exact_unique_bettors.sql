-- The true counts that approx_unique_bettors estimates.
-- uses: local_wagers
SELECT grain, date_trunc(grain, report_date)::DATE AS period_start, site, count(DISTINCT player_id) AS bettors
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM local_wagers WHERE stake > 0)
GROUP BY GROUPING SETS ((grain, period_start, site), (grain, period_start))
