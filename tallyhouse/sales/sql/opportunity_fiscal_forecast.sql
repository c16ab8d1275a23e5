-- The forecast of 31 October 2018 against what became of it.
-- uses: opportunity_history
SELECT (year(h.close_date) - if(month(h.close_date) = 1, 1, 0))::INTEGER AS fiscal_year,
       ((month(h.close_date) + 10) % 12 // 3 + 1)::INTEGER AS fiscal_quarter,
       h.forecast_category, count(*) AS opportunity_count,
       coalesce(sum(h.amount), 0)::DECIMAL(28,2) AS snapshot_amount,
       coalesce(sum(o.amount), 0)::DECIMAL(28,2) AS current_amount,
       coalesce(sum(o.amount) FILTER (o.stage = 'Closed Won'), 0)::DECIMAL(28,2) AS won_amount,
       count(*) FILTER (o.close_date > h.close_date) AS slipped
FROM opportunity_history h JOIN opportunities o USING (opportunity_id)
WHERE DATE '2018-10-31' BETWEEN start_date AND end_date
GROUP BY ALL
