-- Account entries and their players at fourteen calendar grains.
WITH entries AS (SELECT DISTINCT entry_id, player_id, occurred_at AS t, t - INTERVAL 1 MONTH AS fiscal FROM player_events),
buckets AS (
    SELECT player_id,
           strftime(time_bucket(INTERVAL 15 MINUTE, t), '%Y-%m-%d %H:%M') AS "minute15",
           strftime(t, '%Y-%m-%d %H') AS "hour", strftime(t, '%Y-%m-%d') AS "date",
           strftime(date_trunc('week', t), '%Y-%m-%d') AS "week", strftime(t, '%Y-%m') AS "month",
           year(t) || '-Q' || quarter(t) AS "quarter", strftime(t, '%Y') AS "year",
           strftime(t, '%-H') AS hour_of_day, dayname(t) AS day_of_week, strftime(t, '%-d') AS day_of_month,
           strftime(t, '%-j') AS day_of_year, weekofyear(t)::VARCHAR AS week_of_year, monthname(t) AS month_name,
           year(fiscal) || '-Q' || quarter(fiscal) AS fiscal_quarter
    FROM entries
)
SELECT grain, bucket, count(*) AS entries, count(DISTINCT player_id) AS player_count
FROM (UNPIVOT buckets ON COLUMNS(* EXCLUDE (player_id)) INTO NAME grain VALUE bucket)
GROUP BY grain, bucket
