-- Wagering per player, local day and product line.
-- uses: local_wagers
SELECT player_id, report_date, product_line, coalesce(sum(bet_count), 0)::BIGINT AS bets,
       sum(stake)::DECIMAL(28,2) AS bet_amount,
       coalesce(sum(bonus_stake), 0)::DECIMAL(28,2) AS bonus_bet_amount,
       coalesce(sum(payout), 0)::DECIMAL(28,2) AS win_amount,
       coalesce(sum(adjustment), 0)::DECIMAL(28,2) AS adjustments,
       sum(gross)::DECIMAL(28,2) AS ggr, (ggr - bonus_bet_amount)::DECIMAL(28,2) AS ngr,
       CASE WHEN bet_amount > 0 THEN win_amount::DOUBLE / bet_amount END AS rtp
FROM local_wagers WHERE is_settled
GROUP BY player_id, report_date, product_line
