-- Each player's product lines in order of first play.
WITH lines AS (
    SELECT player_id, min(played_at) AS first_at, max(played_at) AS last_at,
           CASE WHEN lower(game_type) = 'sports' THEN 'SBOOK' WHEN is_live_dealer THEN 'LIVEDEALER'
                WHEN lower(game_type) IN ('table', 'card') THEN 'TABLE' ELSE 'SLOTS' END AS line
    FROM wagers GROUP BY player_id, line
)
SELECT player_id, string_agg(line, ' | ' ORDER BY first_at, line) AS line_order,
       string_agg(line, ' | ' ORDER BY line) AS line_set, split_part(line_order, ' | ', 1) AS first_line,
       min(first_at)::DATE AS first_date, max(last_at)::DATE AS last_date,
       (min(first_at) FILTER (line = 'SBOOK'))::DATE AS first_sports_date,
       (min(first_at) FILTER (line <> 'SBOOK'))::DATE AS first_casino_date,
       CASE WHEN first_sports_date IS NULL THEN 'Casino Only' WHEN first_casino_date IS NULL THEN 'SB Only'
            WHEN first_line = 'SBOOK' THEN 'SBOOK to ' || split_part(line_order, ' | ', 2)
            ELSE 'CASINO to SBOOK' END AS cross_sell,
       abs(first_sports_date - first_casino_date)::INTEGER AS days_to_crossover
FROM lines
GROUP BY player_id
