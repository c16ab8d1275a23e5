-- Sessions per site and week.
-- uses: local_entries
SELECT site, date_trunc('week', report_date)::DATE AS week_start, count(DISTINCT player_id) AS player_count,
       count(DISTINCT (player_id, report_date)) AS login_days, count(*) AS sessions,
       sum(minutes)::BIGINT AS session_minutes, avg(minutes) AS avg_minutes,
       CASE week_start WHEN DATE '2019-04-08' THEN 'Current Week' WHEN DATE '2019-04-01' THEN 'Previous Week' END
           AS week_label
FROM local_entries WHERE kind = 'LOGIN'
GROUP BY site, week_start
