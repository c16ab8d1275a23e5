-- Each market's month in dollars.
-- uses: local_wagers, local_entries
WITH facts AS (
    SELECT market, dollar_rate, player_id, report_date, stake, gross, 0 AS bonus FROM local_wagers WHERE is_settled
    UNION ALL
    SELECT market, dollar_rate, player_id, report_date, 0, 0, bonus FROM local_entries WHERE kind = 'BONUS'
),
per_currency AS (
    SELECT market, date_trunc('month', report_date)::DATE AS report_month,
           sum(stake) / dollar_rate AS staked, sum(gross) / dollar_rate AS gross, sum(bonus) / dollar_rate AS bonus,
           count(DISTINCT player_id) FILTER (stake > 0) AS people,
           count(DISTINCT (player_id, report_date)) FILTER (stake > 0) AS visits
    FROM facts GROUP BY market, report_month, dollar_rate
)
SELECT market, report_month, sum(staked) AS handle, sum(gross) AS ggr, sum(bonus) AS bonus_issued,
       sum(people)::BIGINT AS bettors, sum(visits)::BIGINT AS bettor_days,
       coalesce(ggr / nullif(bettors, 0), 0) AS arpu, ggr / nullif(handle, 0) AS hold_rate,
       bonus_issued / nullif(ggr, 0) AS reinvestment
FROM per_currency
GROUP BY market, report_month
