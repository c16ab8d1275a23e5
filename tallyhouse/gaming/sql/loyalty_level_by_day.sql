-- Each real player's loyalty level on every day.
-- uses: local_entries
WITH changes AS (
    SELECT player_id, new_level, timezone('America/New_York', timezone('UTC', occurred_at))::DATE AS changed_on
    FROM local_entries WHERE kind = 'LOYALTY_LEVEL' AND product_code = 'COMBINED'
    QUALIFY row_number() OVER (PARTITION BY player_id, changed_on ORDER BY occurred_at DESC, entry_id DESC) = 1
),
calendar AS (
    SELECT player_id, unnest(generate_series(min(changed_on), DATE '2019-04-15', INTERVAL 1 DAY))::DATE AS report_date
    FROM changes GROUP BY player_id
)
SELECT d.player_id, report_date, new_level AS loyalty_level, changed_on
FROM calendar d ASOF JOIN changes c ON d.player_id = c.player_id AND report_date >= changed_on
WHERE report_date - changed_on <= 2000
