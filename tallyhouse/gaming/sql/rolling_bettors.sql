-- The bettors of every day and of the 7 and the 30 days that end with it, per site and for all sites.
-- uses: local_wagers
WITH active AS (SELECT DISTINCT player_id, report_date AS bet_on, unnest([site, NULL]) AS scope FROM local_wagers WHERE is_settled AND stake > 0),
aged AS (SELECT *, unnest(range(30))::INTEGER AS age FROM active)
SELECT scope AS site, bet_on + age AS report_date, count(DISTINCT player_id) FILTER (age < 1) AS bettors_1,
       count(DISTINCT player_id) FILTER (age < 7) AS bettors_7, count(DISTINCT player_id) AS bettors_30,
       bettors_1 / bettors_30 AS stickiness
FROM aged WHERE bet_on + age <= DATE '2019-04-15'
GROUP BY scope, bet_on + age
