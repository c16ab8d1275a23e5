-- Head counts and net revenue in dollars per cohort of first play and month.
-- uses: real_players, player_day_kpis, game_preference
WITH days AS (
    SELECT *, date_trunc('month', first_date)::DATE AS cohort_month, date_trunc('month', report_date)::DATE AS report_month,
           CASE WHEN first_line = 'SBOOK' THEN 'Sportsbook' WHEN first_line <> 'SBOOK' THEN 'Casino' END AS first_bet_type,
           ['Other', 'Casino', 'Sportsbook', 'Cross-Over'][1 + (first_casino_date IS NOT NULL)::INT + 2 * (first_sports_date IS NOT NULL)::INT] AS user_type
    FROM player_day_kpis JOIN (SELECT player_id, dollar_rate FROM real_players) USING (player_id)
    LEFT JOIN game_preference USING (player_id)
)
SELECT cohort_month, first_bet_type, user_type, report_month, count(DISTINCT player_id) AS player_count,
       count(DISTINCT player_id) FILTER (bet_amount > 0) AS bettors,
       count(DISTINCT player_id) FILTER (date_trunc('month', last_date) = report_month) AS last_played,
       count(DISTINCT player_id) FILTER (
           user_type = 'Cross-Over' AND date_trunc('month', greatest(first_casino_date, first_sports_date)) = report_month
       ) AS crossed_over,
       sum(days.ngr / dollar_rate) AS ngr,
       sum(sum(days.ngr / dollar_rate)) OVER (PARTITION BY cohort_month, first_bet_type, user_type ORDER BY report_month) AS cumulative_ngr
FROM days
GROUP BY cohort_month, first_bet_type, user_type, report_month
