-- Deposits and the posted receipts that match at their first successful step.
-- uses: open_deposits
WITH receipts AS (
    SELECT transaction_id, sum(amount)::DECIMAL(28,2) AS receipt_amount
    FROM payments WHERE pay_method IN ('chck', 'et', 'ref') AND voided_by_payment_id IS NULL
    GROUP BY transaction_id
),
matches AS (
    SELECT line_id, transaction_id, 1 AS match_step, amount AS deposit_amount, receipt_amount
    FROM open_deposits JOIN receipts
      ON nullif(ltrim(account_no, '0'), '') = ltrim(right(split_part(transaction_id, '-', 1), 10), '0')
     AND nullif(ltrim(recon_key, '0'), '') = ltrim(right(regexp_replace(transaction_id, '^[^-]*-', ''), 8), '0')
    WHERE transaction_id LIKE '%-%'
    UNION ALL
    SELECT line_id, transaction_id, 2, amount, receipt_amount
    FROM open_deposits JOIN receipts ON nullif(ltrim(recon_key, '0'), '') = ltrim(transaction_id, '0')
    WHERE length(ltrim(recon_key, '0')) >= 8 OR abs(amount - receipt_amount) < 5
    UNION ALL
    SELECT line_id, transaction_id, 3, amount, receipt_amount
    FROM open_deposits JOIN receipts
      ON nullif(ltrim(right(recon_key, 8), '0'), '') = ltrim(right(transaction_id, 8), '0')
    WHERE abs(amount - receipt_amount) < 5
)
SELECT * FROM matches QUALIFY match_step = min(match_step) OVER (PARTITION BY line_id)
