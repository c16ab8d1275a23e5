-- Revenue and players by weekday, with a column per year.
-- uses: local_wagers
SELECT site, currency, isodow(report_date)::INTEGER AS weekday_no, dayname(report_date) AS weekday_name,
       (sum(gross) FILTER (year(report_date) = 2017))::DECIMAL(28,2) AS ggr_2017,
       (sum(gross) FILTER (year(report_date) = 2018))::DECIMAL(28,2) AS ggr_2018,
       (sum(gross) FILTER (year(report_date) = 2019))::DECIMAL(28,2) AS ggr_2019,
       count(DISTINCT player_id) FILTER (year(report_date) = 2017) AS players_2017,
       count(DISTINCT player_id) FILTER (year(report_date) = 2018) AS players_2018,
       count(DISTINCT player_id) FILTER (year(report_date) = 2019) AS players_2019
FROM local_wagers WHERE is_settled
GROUP BY ALL
