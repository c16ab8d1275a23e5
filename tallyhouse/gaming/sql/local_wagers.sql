-- Each wager of a real player once, on its local day.
-- uses: real_players
SELECT w.*, site, market, currency, dollar_rate, zone,
       timezone(zone, timezone('UTC', played_at))::DATE AS report_date,
       game_code IS NOT NULL AND bet_status IS DISTINCT FROM 1 AS is_settled,
       CASE WHEN lower(game_type) = 'sports' THEN 'SBOOK' WHEN is_live_dealer THEN 'LIVEDEALER'
            WHEN lower(game_type) IN ('table', 'card') THEN 'TABLE' ELSE 'SLOTS' END AS product_line,
       stake - coalesce(payout, 0) + coalesce(adjustment, 0) AS gross
FROM (SELECT DISTINCT * FROM wagers) w JOIN real_players USING (player_id)
