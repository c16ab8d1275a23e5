-- Deposits and approved withdrawals per site and local day.
-- uses: local_entries
SELECT site, currency, booking_date AS report_date,
       count(*) FILTER (kind = 'DEPOSIT') AS deposits,
       count(DISTINCT player_id) FILTER (kind = 'DEPOSIT') AS depositors,
       coalesce(sum(amount) FILTER (kind = 'DEPOSIT'), 0)::DECIMAL(28,2) AS deposit_amount,
       count(*) FILTER (is_withdrawal) AS withdrawals,
       count(DISTINCT player_id) FILTER (is_withdrawal) AS withdrawers,
       coalesce(sum(amount) FILTER (is_withdrawal), 0)::DECIMAL(28,2) AS withdrawal_amount,
       (deposit_amount - withdrawal_amount)::DECIMAL(28,2) AS net_deposits
FROM local_entries WHERE kind = 'DEPOSIT' OR is_withdrawal
GROUP BY site, currency, booking_date
