-- Active players of each kind per site and local day.
-- uses: real_players, local_wagers, local_entries
WITH facts AS (
    SELECT site, player_id, report_date, product_line, stake, stake - coalesce(bonus_stake, 0) AS real_stake
    FROM local_wagers WHERE is_settled
    UNION ALL BY NAME
    SELECT site, player_id, report_date, kind, amount FROM local_entries WHERE kind IN ('DEPOSIT', 'LOGIN')
),
per_player AS (
    SELECT site, report_date, sum(amount) FILTER (kind = 'DEPOSIT') AS deposited, bool_or(kind = 'LOGIN') AS logged_in,
           sum(stake) AS staked, sum(stake) FILTER (product_line = 'SBOOK') AS on_sports,
           sum(stake) FILTER (product_line <> 'SBOOK') AS in_casino, sum(real_stake) AS real_money
    FROM facts GROUP BY site, report_date, player_id
)
SELECT site, report_date, site || '|' || report_date AS row_key,
       count(*) FILTER (deposited > 0) AS depositors, count(*) FILTER (logged_in) AS login_players,
       count(*) FILTER (staked > 0) AS bettors, count(*) FILTER (on_sports > 0) AS sports_bettors,
       count(*) FILTER (in_casino > 0) AS casino_bettors, count(*) FILTER (real_money > 0) AS real_money_bettors,
       (1 + report_date - (SELECT min(signup_day) FROM real_players p WHERE p.site = d.site))::INTEGER AS days_live,
       report_date = DATE '2019-02-03' AS is_comparison_date
FROM per_player d
GROUP BY site, report_date
