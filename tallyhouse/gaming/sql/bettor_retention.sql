-- The bettors of every two weeks, months and quarters, per site and for all sites.
-- uses: local_wagers
WITH scoped AS (SELECT player_id, report_date, unnest([site, NULL]) AS scope FROM local_wagers WHERE is_settled AND stake > 0),
periods AS (
    SELECT grain, scope, date_trunc(grain, report_date)::DATE AS period, list(DISTINCT player_id) AS bettors
    FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM scoped)
    GROUP BY ALL
)
SELECT a.grain, a.scope AS site, a.period AS first_period, b.period AS second_period,
       len(a.bettors) AS first_bettors, len(b.bettors) AS second_bettors, len(list_intersect(a.bettors, b.bettors)) AS retained,
       first_bettors - retained AS lost, second_bettors - retained AS gained,
       len(list_distinct(a.bettors || b.bettors)) AS total_bettors, retained / first_bettors AS retention_rate
FROM periods a JOIN periods b ON a.grain = b.grain AND a.scope IS NOT DISTINCT FROM b.scope AND a.period <= b.period
