-- The funnel on every day.
-- uses: opportunity_history
SELECT snapshot_date, stage, count(*) AS opportunity_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount,
       coalesce(sum(arr), 0)::DECIMAL(28,2) AS arr, coalesce(sum(incremental_arr), 0)::DECIMAL(28,2) AS incremental_arr
FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS snapshot_date FROM opportunity_history)
GROUP BY snapshot_date, stage
