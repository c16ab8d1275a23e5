-- The hundred largest wagers of each site's month.
-- uses: local_wagers
SELECT site, date_trunc('month', report_date)::DATE AS report_month,
       (row_number() OVER (PARTITION BY site, report_month ORDER BY stake DESC, wager_id))::INTEGER AS row_no,
       wager_id, player_id, game_code, stake,
       (sum(stake) OVER (PARTITION BY site, report_month))::DECIMAL(28,2) AS cell_stake
FROM local_wagers WHERE is_settled
QUALIFY row_no <= 100
