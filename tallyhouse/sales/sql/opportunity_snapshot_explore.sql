-- The funnel at each month's end and on the last day, broken down in four ways.
-- uses: opportunity_history
WITH dates AS (
    SELECT least(last_day(first_day), DATE '2019-04-15') AS snapshot_date
    FROM generate_series(DATE '2000-01-01', DATE '2019-04-01', INTERVAL 1 MONTH) months (first_day)
),
held AS (
    SELECT h.*, snapshot_date, account_name, owner_code, o.amount AS amount_now,
           created_at - INTERVAL 1 MONTH AS created_shifted, h.close_date - INTERVAL 1 MONTH AS close_shifted
    FROM opportunity_history h JOIN dates ON snapshot_date BETWEEN start_date AND end_date JOIN opportunities o USING (opportunity_id)
),
members AS (
    SELECT *, unnest(['account', 'owner', 'created_quarter', 'close_quarter']) AS breakdown,
           unnest([account_name, owner_code, year(created_shifted) || '-Q' || quarter(created_shifted),
                   year(close_shifted) || '-Q' || quarter(close_shifted)]) AS member
    FROM held
)
SELECT breakdown, member, snapshot_date, forecast_category, count(*) AS opportunity_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS snapshot_amount, coalesce(sum(arr), 0)::DECIMAL(28,2) AS snapshot_arr,
       coalesce(sum(incremental_arr), 0)::DECIMAL(28,2) AS snapshot_incremental_arr,
       coalesce(sum(amount_now), 0)::DECIMAL(28,2) AS current_amount
FROM members
GROUP BY ALL
