-- Bank lines with their ledger entries and bulk checks, per month, feed and type code.
-- uses: dated_bank_lines
SELECT date_trunc('month', deposit_date)::DATE AS deposit_month, feed, type_code, count(*) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS line_amount, coalesce(sum(fee), 0)::DECIMAL(28,2) AS fees,
       coalesce(sum(len(postings)), 0)::BIGINT AS entry_count,
       coalesce(sum(list_sum([p.amount FOR p IN postings])), 0)::DECIMAL(28,2) AS entry_amount,
       coalesce(sum(list_unique([c FOR c IN check_numbers IF c <> ''])), 0)::BIGINT AS check_count
FROM dated_bank_lines
GROUP BY deposit_month, feed, type_code
