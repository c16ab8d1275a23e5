-- Open balances by bill type, product and age, with subtotals.
-- uses: open_receivable_items
WITH banded AS (
    SELECT *, if(age_days >= 0, open_amount, NULL) AS aged,
           CASE WHEN kind = 'credit' THEN 'credit' WHEN age_days IS NULL THEN 'undated'
                WHEN age_days > 365 THEN 'over_365' WHEN age_days > 180 THEN '181_365' WHEN age_days > 90 THEN '91_180'
                WHEN age_days > 60 THEN '61_90' WHEN age_days > 30 THEN '31_60' WHEN age_days >= 0 THEN '0_30'
                ELSE 'future' END AS age_band
    FROM open_receivable_items
)
SELECT (3 - bit_count(grouping(bill_type, product, age_band)))::INTEGER AS depth, bill_type, product, age_band,
       count(DISTINCT order_id) AS order_count, sum(open_amount) AS balance,
       sum(if(age_days > 90, open_amount, 0)) AS overdue, overdue / sum(aged) AS overdue_share,
       sum(aged * age_days) / sum(aged) AS mean_age_days
FROM banded
GROUP BY ROLLUP (bill_type, product, age_band)
