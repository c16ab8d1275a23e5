-- The lines that are matched: all but the card processor's, after 2017.
-- uses: dated_bank_lines
SELECT * FROM dated_bank_lines WHERE feed <> 'gateway' AND year(deposit_date) > 2017
