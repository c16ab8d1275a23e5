-- The bettors since 17 March 2019 against all earlier ones, per site and for all sites.
-- uses: local_wagers
WITH bettors AS (
    SELECT site, player_id, min(report_date) < DATE '2019-03-17' AS is_earlier, max(report_date) >= DATE '2019-03-17' AS is_recent
    FROM local_wagers WHERE is_settled AND stake > 0
    GROUP BY ALL
)
SELECT site, count(*) FILTER (is_earlier) AS first_bettors, count(*) FILTER (is_recent) AS second_bettors,
       count(*) FILTER (is_earlier AND is_recent) AS retained, count(*) FILTER (NOT is_recent) AS lost,
       count(*) FILTER (NOT is_earlier) AS gained, count(*) AS total_bettors, retained / nullif(first_bettors, 0) AS retention_rate
FROM bettors
GROUP BY ROLLUP (site)
