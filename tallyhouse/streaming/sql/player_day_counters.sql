-- Login and wallet counters per player and local day, once every entry has arrived.
-- uses: local_entries
SELECT player_id, report_date, count(*) FILTER (kind = 'LOGIN') AS sessions,
       coalesce(sum(minutes) FILTER (kind = 'LOGIN'), 0)::BIGINT AS session_minutes,
       count(*) FILTER (kind = 'DEPOSIT') AS deposits,
       coalesce(sum(amount) FILTER (kind = 'DEPOSIT'), 0)::DECIMAL(28,2) AS deposit_amount,
       coalesce(sum(amount) FILTER (is_withdrawal), 0)::DECIMAL(28,2) AS withdrawal_amount
FROM local_entries WHERE kind IN ('LOGIN', 'DEPOSIT') OR is_withdrawal
GROUP BY player_id, report_date
