-- Six wagering measures per site and week, stacked. No rate is given for PEN.
-- uses: local_wagers
WITH per_currency AS (
    SELECT site, date_trunc('week', report_date)::DATE AS week_start, if(currency = 'PEN', 1, dollar_rate) AS rate,
           coalesce(sum(bet_count), 0) AS bets, sum(stake) / rate AS staked, sum(gross) / rate AS gross,
           coalesce(sum(payout), 0) / rate AS won, count(DISTINCT player_id) FILTER (stake > 0) AS bettors
    FROM local_wagers WHERE is_settled GROUP BY site, week_start, rate
)
SELECT unnest(['bets', 'bet_amount', 'ggr', 'unique_bettors', 'rtp', 'avg_bet']) AS kpi, site, week_start,
       unnest([sum(bets)::DOUBLE, sum(staked), sum(gross), sum(bettors)::DOUBLE,
               sum(won) / nullif(sum(staked), 0), sum(staked) / nullif(sum(bets), 0)]) AS kpi_value
FROM per_currency
GROUP BY site, week_start
