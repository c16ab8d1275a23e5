-- Promoted sports bets per player, local day and reward type.
-- uses: local_wagers
SELECT player_id, report_date, reward_type, count(*) AS promo_bets,
       count(*) FILTER (bet_status <> 7 AND payout > stake AND boost IS DISTINCT FROM 0) AS won,
       count(*) FILTER (bet_status <> 7 AND payout < stake AND payout = 0) AS lost,
       count(*) FILTER (bet_status <> 7 AND payout = stake) AS voided,
       sum(stake)::DECIMAL(28,2) AS handle, coalesce(sum(payout), 0)::DECIMAL(28,2) AS win_amount,
       coalesce(if(reward_type = 'FREE_BET', sum(stake), sum(boost)), 0)::DECIMAL(28,2) AS bonus_cost
FROM local_wagers
WHERE reward_type IN ('FREE_BET', 'ODDS_BOOST', 'PROFIT_BOOST') AND bet_status IN (2, 3, 7) AND NOT is_retail
GROUP BY player_id, report_date, reward_type
