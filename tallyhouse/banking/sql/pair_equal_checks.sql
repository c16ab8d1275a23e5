-- The n-th posted check with the n-th lockbox line of a day and amount.
-- uses: dated_bank_lines
WITH posted AS (
    SELECT payment_id, paid_at::DATE AS check_date, amount,
           row_number() OVER (PARTITION BY paid_at::DATE, amount ORDER BY payment_id) AS occurrence
    FROM payments WHERE pay_method = 'chck' AND voided_by_payment_id IS NULL
),
banked AS (
    SELECT line_id, deposit_date AS check_date, amount,
           row_number() OVER (PARTITION BY deposit_date, amount ORDER BY line_id) AS occurrence
    FROM dated_bank_lines WHERE feed = 'lockbox'
)
SELECT payment_id, line_id, check_date, amount, occurrence::INTEGER AS occurrence
FROM posted JOIN banked USING (check_date, amount, occurrence)
