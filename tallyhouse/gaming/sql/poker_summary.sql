-- Poker per site and month.
-- uses: local_entries
SELECT site, currency, date_trunc('month', report_date)::DATE AS report_month,
       count(DISTINCT player_id) AS poker_players,
       count(DISTINCT player_id) FILTER (poker.game = 'cash') AS cash_players,
       count(DISTINCT player_id) FILTER (poker.game IN ('sng', 'mtt')) AS tournament_players,
       count(DISTINCT player_id) FILTER (poker.game = 'sng') AS sng_players,
       count(DISTINCT player_id) FILTER (poker.game = 'mtt') AS mtt_players,
       coalesce(sum(amount) FILTER (poker.game = 'cash'), 0)::DECIMAL(28,2) AS cash_bets,
       count(*) FILTER (poker.game IN ('sng', 'mtt')) AS buyins,
       coalesce(sum(amount) FILTER (poker.game IN ('sng', 'mtt')), 0)::DECIMAL(28,2) AS buyin_amount,
       coalesce(sum(poker.ticket) FILTER (poker.game IN ('sng', 'mtt')), 0)::DECIMAL(28,2) AS ticket_amount,
       coalesce(sum(poker.winnings), 0)::DECIMAL(28,2) AS winnings,
       coalesce(sum(poker.rake), 0)::DECIMAL(28,2) AS rake
FROM local_entries WHERE kind = 'POKER'
GROUP BY ALL
