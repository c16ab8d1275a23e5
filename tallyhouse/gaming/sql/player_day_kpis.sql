-- Every real player on every day since sign-up.
-- uses: real_players, local_entries, player_day_game_stats
WITH calendar AS (
    SELECT *, unnest(generate_series(signup_at::DATE - 1, DATE '2019-04-15', INTERVAL 1 DAY))::DATE AS report_date
    FROM real_players
),
account AS (
    SELECT player_id, booking_date AS report_date, count(*) FILTER (kind = 'LOGIN') AS logins,
           sum(amount) FILTER (kind = 'DEPOSIT') AS paid_in, sum(amount) FILTER (is_withdrawal) AS paid_out,
           sum(bonus) AS bonus
    FROM local_entries GROUP BY player_id, booking_date
),
play AS (
    SELECT player_id, report_date, sum(bets) AS placed, sum(bet_amount) AS staked, sum(win_amount) AS won,
           sum(ggr) AS gross, sum(ngr) AS net
    FROM player_day_game_stats GROUP BY ALL
)
SELECT player_id, report_date, site,
       if(report_date = signup_day, 1, 0) AS registrations, if(report_date = first_deposit_day, 1, 0) AS ftds,
       coalesce(logins, 0) AS sessions,
       coalesce(paid_in, 0)::DECIMAL(28,2) AS deposit_amount,
       coalesce(paid_out, 0)::DECIMAL(28,2) AS withdrawal_amount,
       (deposit_amount - withdrawal_amount)::DECIMAL(28,2) AS net_deposits,
       coalesce(bonus, 0)::DECIMAL(28,2) AS bonus_issued,
       coalesce(placed, 0)::BIGINT AS bets,
       coalesce(staked, 0)::DECIMAL(28,2) AS bet_amount,
       coalesce(won, 0)::DECIMAL(28,2) AS win_amount,
       coalesce(gross, 0)::DECIMAL(28,2) AS ggr,
       coalesce(net, 0)::DECIMAL(28,2) AS ngr,
       CASE WHEN staked > 0 THEN won::DOUBLE / staked END AS rtp
FROM calendar LEFT JOIN account USING (player_id, report_date) LEFT JOIN play USING (player_id, report_date)
