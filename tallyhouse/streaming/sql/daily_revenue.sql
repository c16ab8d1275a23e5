-- Daily gaming revenue with late wagers counted apart, once every wager has arrived.
-- uses: local_wagers
SELECT site, currency, report_date, count(*) FILTER (NOT is_late) AS wager_count,
       coalesce(sum(stake) FILTER (NOT is_late), 0)::DECIMAL(28,2) AS bet_amount,
       coalesce(sum(gross) FILTER (NOT is_late), 0)::DECIMAL(28,2) AS ggr,
       count(*) FILTER (is_late) AS late_count,
       coalesce(sum(stake) FILTER (is_late), 0)::DECIMAL(28,2) AS late_amount
FROM (SELECT *, timezone(zone, timezone('UTC', loaded_at))::DATE > report_date + 1 AS is_late FROM local_wagers)
WHERE is_settled
GROUP BY site, currency, report_date
