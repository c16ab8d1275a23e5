-- March 2019 against February 2019, day by day.
-- uses: local_wagers
SELECT site, currency, (day(report_date) - 1)::INTEGER AS day_no,
       coalesce(sum(stake) FILTER (month(report_date) = 2), 0)::DECIMAL(28,2) AS pre_handle,
       coalesce(sum(stake) FILTER (month(report_date) = 3), 0)::DECIMAL(28,2) AS promo_handle,
       count(DISTINCT player_id) FILTER (month(report_date) = 2) AS pre_players,
       count(DISTINCT player_id) FILTER (month(report_date) = 3) AS promo_players,
       promo_handle::DOUBLE / nullif(pre_handle, 0) AS handle_ratio
FROM local_wagers WHERE is_settled AND report_date BETWEEN DATE '2019-02-01' AND DATE '2019-03-31'
GROUP BY site, currency, day_no
