-- The new, retained, reactivated and lapsed bettors of every week, month and quarter, per site and for all sites.
-- uses: local_wagers
WITH grains(grain, step) AS (VALUES ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH), ('quarter', INTERVAL 3 MONTH)),
active AS (
    SELECT DISTINCT grain, site, player_id, date_trunc(grain, report_date)::DATE AS period, (period + step)::DATE AS next_period
    FROM local_wagers, grains WHERE is_settled AND stake > 0 AND report_date <= DATE '2019-04-15'
),
states AS (
    SELECT grain, site, period,
           CASE WHEN row_number() OVER own = 1 THEN 'new' WHEN lag(next_period) OVER own = period THEN 'retained'
                ELSE 'reactivated' END AS state
    FROM active WINDOW own AS (PARTITION BY grain, player_id ORDER BY period)
    UNION ALL
    SELECT grain, site, next_period, 'lapsed' FROM active
    QUALIFY lead(period) OVER (PARTITION BY grain, player_id ORDER BY period) IS DISTINCT FROM next_period
)
SELECT grain, scope AS site, period, count(*) FILTER (state != 'lapsed') AS bettors,
       count(*) FILTER (state = 'new') AS new_bettors, count(*) FILTER (state = 'retained') AS retained,
       count(*) FILTER (state = 'reactivated') AS reactivated, count(*) FILTER (state = 'lapsed') AS lapsed
FROM (SELECT *, unnest([site, NULL]) AS scope FROM states) WHERE period <= DATE '2019-04-15'
GROUP BY grain, scope, period
