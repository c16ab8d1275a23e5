-- Trace number, company id and class of each credit with a memo.
-- uses: dated_bank_lines
SELECT line_id,
       nullif(rtrim(ltrim(replace(
           CASE WHEN type_code = '195' THEN bank_ref
                WHEN contains(memo, 'RMR*IV*') THEN regexp_extract(memo, 'RMR\*IV\*([^*]*)', 1)
                WHEN contains(memo, 'TRN*1*TRN*1*') THEN regexp_extract(memo, 'TRN\*1\*TRN\*1\*([^*]*)', 1)
                WHEN contains(memo, 'TRN*1*') THEN regexp_extract(memo, 'TRN\*1\*([^*]*)', 1)
                WHEN contains(memo, 'TRN|1|') THEN regexp_extract(memo, 'TRN\|1\|([^|]*)', 1)
                WHEN contains(memo, 'TRN# ') THEN regexp_extract(memo, 'TRN# ([^ ]*)', 1)
                WHEN contains(memo, 'ACH ID:') THEN regexp_extract(memo, 'ACH ID:([^ ]*)', 1)
                WHEN contains(memo, 'PAYMENT ID:') THEN regexp_extract(memo, 'PAYMENT ID:([^ ]*)', 1)
                ELSE memo END,
           ' ', ''), '0'), '!'), '') AS trace,
       if(contains(memo, 'CO ID:'), regexp_extract(memo, 'CO ID:([^ ]*)', 1), 'No COID') AS company_id,
       coalesce(hand_tag, 'revenue') AS revenue_class,
       if(caption LIKE '%Refund%', 'Refund', 'Payment') AS direction
FROM dated_bank_lines
WHERE feed IN ('upload', 'bank') AND memo NOT LIKE '%BANKCARD%'
  AND coalesce(type_code, '') NOT IN ('475', '495', '555', '661', '699')
