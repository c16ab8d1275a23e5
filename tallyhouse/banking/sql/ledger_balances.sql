-- Card bookings per month and ledger.
-- uses: dated_bank_lines
WITH cards AS (
    SELECT date_trunc('month', posted_at)::DATE AS posted_month, postings, related_count,
           coalesce(amount, 0)::DOUBLE AS amount, coalesce(fee, 0)::DOUBLE AS fee,
           transfer_id IN (SELECT transfer_id FROM bank_lines WHERE feed = 'bank') AS is_paid_out
    FROM dated_bank_lines WHERE feed = 'gateway' AND type_code <> 'transfer'
),
posted AS (SELECT posted_month, fee, related_count, unnest(postings) AS p FROM cards WHERE related_count > 0),
booked (posted_month, ledger, amount) AS (
    SELECT posted_month, 1, coalesce(p.amount, 0)::DOUBLE FROM posted WHERE p.ledger = 1
    UNION ALL SELECT posted_month, 3, coalesce(p.amount, 0) - fee / related_count FROM posted WHERE p.ledger = 3
    UNION ALL SELECT posted_month, 2, coalesce(p.amount, 0) + fee / related_count FROM posted
              WHERE p.ledger = 2 AND p.entry_type = 'Reconciliation'
    UNION ALL SELECT posted_month, 2, coalesce(p.amount, 0) - fee FROM posted
              WHERE p.ledger = 2 AND p.entry_type = 'Automatic'
    UNION ALL SELECT posted_month, 6, fee FROM cards
    UNION ALL SELECT posted_month, 3, -amount FROM cards
    UNION ALL SELECT posted_month, 4, amount FROM cards
    UNION ALL SELECT posted_month, 4, -amount FROM cards WHERE is_paid_out
    UNION ALL SELECT posted_month, 5, amount FROM cards WHERE is_paid_out
)
SELECT posted_month, ledger, count(*) AS bookings, if(abs(sum(amount)) < 0.001, 0, sum(amount)) AS balance
FROM booked
GROUP BY posted_month, ledger
