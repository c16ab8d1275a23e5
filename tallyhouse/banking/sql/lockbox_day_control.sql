-- Lockbox checks against the direct feed's day totals.
-- uses: dated_bank_lines
WITH items AS (SELECT deposit_date, count(*) AS n, sum(amount) AS amount FROM dated_bank_lines WHERE feed = 'lockbox' GROUP BY ALL),
totals AS (
    SELECT deposit_date, count(*) AS n, sum(amount) AS amount
    FROM dated_bank_lines WHERE feed = 'bank' AND type_code = '115' GROUP BY ALL
)
SELECT deposit_date, coalesce(items.n, 0) AS checks, coalesce(items.amount, 0)::DECIMAL(28,2) AS check_total,
       coalesce(totals.n, 0) AS bank_lines, coalesce(totals.amount, 0)::DECIMAL(28,2) AS bank_total,
       (bank_total - check_total)::DECIMAL(28,2) AS difference,
       CASE WHEN totals.n IS NULL THEN 'no_bank_total' WHEN items.n IS NULL THEN 'no_checks'
            WHEN difference = 0 THEN 'agrees' ELSE 'differs' END AS verdict
FROM items FULL JOIN totals USING (deposit_date)
