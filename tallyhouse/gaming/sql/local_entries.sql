-- Each account entry of a real player once, on its local day. A bank transfer is booked on the day of its request.
-- uses: real_players
SELECT e.*, site, market, currency, dollar_rate,
       timezone(zone, timezone('UTC', occurred_at))::DATE AS report_date,
       CASE WHEN kind = 'DEPOSIT' AND pay_method = 'BANK_TRANSFER' AND requested_at IS NOT NULL
            THEN timezone(zone, timezone('UTC', requested_at))::DATE ELSE report_date END AS booking_date,
       kind = 'WITHDRAWAL' AND entry_status = 'APPROVED' AS is_withdrawal,
       coalesce(date_diff('minute', date_trunc('minute', occurred_at), date_trunc('minute', ended_at)), 0) AS minutes,
       if(kind = 'BONUS', coalesce(amount, 0) - coalesce(voided_amount, 0), 0) AS bonus
FROM (SELECT DISTINCT * FROM player_events) e JOIN real_players USING (player_id)
