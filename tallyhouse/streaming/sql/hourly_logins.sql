-- Logins per site and hour in UTC, once every entry has arrived. How many were late depends on the batches.
-- uses: local_entries
SELECT site, occurred_at::DATE AS login_date, hour(occurred_at)::INT AS hour_of_day, count(*) AS sessions,
       sum(minutes)::BIGINT AS session_minutes
FROM local_entries WHERE kind = 'LOGIN'
GROUP BY ALL
