-- Catalogue measures in dollars per market, quarter and VIP status, over all days of all real players.
-- uses: real_players, local_wagers, local_entries, player_day_kpis, free_bet_activity, vip_level_by_day
WITH facts AS (
    SELECT player_id, report_date, registrations, ftds, net_deposits, bet_amount, ggr, bonus_issued FROM player_day_kpis
    UNION ALL BY NAME
    SELECT player_id, report_date, if(product_line = 'SBOOK', stake, 0) AS sbook_stake,
           if(product_line = 'SBOOK', gross, 0) AS sbook_gross, if(product_line = 'SBOOK', 0, gross) AS casino_gross
    FROM local_wagers WHERE is_settled
    UNION ALL BY NAME
    SELECT player_id, booking_date AS report_date, poker.rake AS rake FROM local_entries WHERE kind = 'POKER'
    UNION ALL BY NAME SELECT player_id, report_date, issued FROM free_bet_activity
),
lived AS (SELECT * FROM facts SEMI JOIN player_day_kpis USING (player_id, report_date)),
per_currency AS (
    SELECT market, date_trunc('quarter', report_date)::DATE AS quarter_start, coalesce(vip_status, 'Uncoded') AS status,
           sum(registrations) AS signups, sum(ftds) AS first_deposits,
           count(DISTINCT player_id) FILTER (bet_amount > 0) AS bettors, count(*) FILTER (bet_amount > 0) AS bettor_days,
           coalesce(sum(COLUMNS(['net_deposits', 'ggr', 'bonus_issued', 'sbook_stake', 'sbook_gross', 'casino_gross',
                                 'rake', 'issued'])), 0) / dollar_rate
    FROM lived JOIN real_players USING (player_id) LEFT JOIN vip_level_by_day USING (player_id, report_date)
    GROUP BY market, quarter_start, status, dollar_rate
)
SELECT market, quarter_start, status AS vip_status, sum(signups)::BIGINT AS registrations,
       sum(first_deposits) / nullif(registrations, 0) AS ftd_rate, sum(net_deposits) AS net_deposits,
       sum(bettors)::BIGINT AS unique_bettors, sum(bettor_days)::BIGINT AS active_bettor_days,
       sum(casino_gross) AS casino_ggr, sum(sbook_gross) AS sbook_ggr,
       sbook_ggr / nullif(sum(sbook_stake), 0) AS sbook_hold_rate, sum(rake) AS poker_rake,
       sum(ggr) / nullif(unique_bettors, 0) AS arpu, sum(bonus_issued + issued) / nullif(sum(ggr), 0) AS reinvestment
FROM per_currency
GROUP BY market, quarter_start, status
