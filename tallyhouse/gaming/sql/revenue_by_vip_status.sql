-- Gaming revenue by the VIP status held on the day of play.
-- uses: local_wagers, vip_changes
WITH coded AS (
    SELECT w.*, if(report_date - changed_on <= 2000, new_level, NULL) AS code
    FROM local_wagers w ASOF LEFT JOIN vip_changes c ON w.player_id = c.player_id AND report_date >= changed_on
    WHERE is_settled
)
SELECT site, currency, date_trunc('month', report_date)::DATE AS report_month,
       CASE coalesce(code, 1) WHEN 11 THEN 'Bonus Blocked' WHEN 1 THEN 'Uncoded' ELSE 'Coded' END AS vip_status,
       count(DISTINCT player_id) AS player_count, sum(stake)::DECIMAL(28,2) AS bet_amount, sum(gross)::DECIMAL(28,2) AS ggr
FROM coded
GROUP BY ALL
