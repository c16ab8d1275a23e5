-- The reconciliation by month.
-- uses: deposit_reconciliation
SELECT date_trunc('month', deposit_date)::DATE AS deposit_month, count(*) AS deposits,
       count(*) FILTER (match_type = 'Unmatched') AS unmatched,
       count(*) FILTER (match_type = 'Matched With Var') AS with_variance,
       coalesce(sum(deposit_amount), 0)::DECIMAL(28,2) AS deposit_total,
       coalesce(sum(variance), 0)::DECIMAL(28,2) AS variance_total,
       count(DISTINCT deposit_date)
           FILTER (deposit_date IN (SELECT start_date FROM reference_sheets WHERE sheet = 'business_day'))
           AS business_days,
       deposit_total::DOUBLE / nullif(count(DISTINCT deposit_date)
           FILTER (deposit_date IN (SELECT start_date FROM reference_sheets WHERE sheet = 'business_day')), 0)
           AS per_business_day
FROM deposit_reconciliation
GROUP BY deposit_month
