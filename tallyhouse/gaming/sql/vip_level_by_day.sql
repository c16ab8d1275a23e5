-- Each real player's VIP code on every local day of the player's lifetime.
-- uses: real_players, vip_changes
WITH calendar AS (
    SELECT player_id, unnest(generate_series(signup_at::DATE - 1, DATE '2019-04-15', INTERVAL 1 DAY))::DATE AS report_date
    FROM real_players
)
SELECT d.player_id, report_date, CASE WHEN report_date - c.changed_on <= 2000 THEN new_level END AS vip_code,
       CASE coalesce(vip_code, 1) WHEN 11 THEN 'Bonus Blocked' WHEN 1 THEN 'Uncoded' ELSE 'Coded' END AS vip_status,
       CASE WHEN report_date - c.changed_on <= 2000 THEN c.changed_on END AS changed_on
FROM calendar d ASOF LEFT JOIN vip_changes c ON d.player_id = c.player_id AND report_date >= c.changed_on
