-- Each user's spells: the sets of subscriptions that are linked directly or through others.
-- uses: real_subscriptions
WITH RECURSIVE runs AS (
    SELECT subscription_id, user_id, created_on AS first_day,
           if(ended_on IS NULL, DATE '9000-01-01', greatest(ended_on, created_on)) AS last_day
    FROM real_subscriptions
),
links AS (
    SELECT a.subscription_id AS one, b.subscription_id AS other
    FROM runs a JOIN runs b USING (user_id)
    WHERE b.first_day - a.last_day < 15 AND a.first_day - b.last_day < 15
),
reach AS (SELECT * FROM links UNION SELECT r.one, l.other FROM reach r JOIN links l ON l.one = r.other),
spells AS (SELECT one AS subscription_id, min(other) AS spell FROM reach GROUP BY one)
SELECT user_id, min(first_day) AS spell_start, nullif(max(last_day), DATE '9000-01-01') AS spell_end,
       count(*) AS subscription_count
FROM runs JOIN spells USING (subscription_id)
GROUP BY user_id, spell
