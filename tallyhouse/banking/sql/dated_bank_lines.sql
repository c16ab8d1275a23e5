-- Each bank line once, with its deposit date.
SELECT DISTINCT *,
       (CASE WHEN feed = 'bank' THEN posted_at - INTERVAL 8 HOUR ELSE posted_at END)::DATE AS deposit_date
FROM bank_lines
