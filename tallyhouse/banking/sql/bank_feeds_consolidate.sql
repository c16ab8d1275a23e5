-- One deposit table from three feeds.
-- uses: dated_bank_lines
SELECT line_id, feed, deposit_date, account_no,
       CASE WHEN feed = 'lockbox' THEN '115' ELSE type_code END AS type_code,
       recon_key,
       (CASE WHEN feed = 'bank' AND (type_code IN ('115', '275') OR memo LIKE '%TRSF TO%') THEN 0
             ELSE amount END)::DECIMAL(18,2) AS deposit_amount
FROM dated_bank_lines
WHERE (feed IN ('lockbox', 'bank') AND deposit_date >= DATE '2016-01-01')
   OR (feed = 'upload' AND deposit_date < DATE '2016-01-01' AND account_no <> '2')
   OR (feed = 'upload' AND deposit_date > DATE '2016-01-01' AND (account_no = '2' OR caption = 'Check Refund'))
