-- Free bets issued, placed and won per player and local day, with the player's balances.
-- uses: local_wagers, local_entries
WITH prizes AS (
    SELECT player_id, report_date, entry_status, CASE WHEN json_valid(prize) THEN prize ->> '$.AMOUNT' END AS stated,
           CASE WHEN stated SIMILAR TO '[0-9]{1,12}(\.[0-9]{1,2})?' THEN stated::DECIMAL(18,2) ELSE 0 END AS worth
    FROM local_entries WHERE kind = 'FREE_BET'
),
facts AS (
    SELECT player_id, report_date, worth, 0 AS stake, 0 AS payout FROM prizes
    UNION ALL
    SELECT player_id, report_date, 0, stake, coalesce(payout, 0)
    FROM local_wagers WHERE reward_type = 'FREE_BET' AND bet_status IN (2, 3, 7)
)
SELECT player_id, report_date, sum(worth)::DECIMAL(28,2) AS issued, sum(stake)::DECIMAL(28,2) AS placed,
       sum(payout)::DECIMAL(28,2) AS won,
       (SELECT coalesce(sum(worth), 0) FROM prizes p
        WHERE p.player_id = f.player_id AND entry_status = 'ACTIVE')::DECIMAL(28,2) AS outstanding,
       (SELECT coalesce(sum(worth), 0) FROM prizes p
        WHERE p.player_id = f.player_id AND entry_status = 'IN_USE')::DECIMAL(28,2) AS in_use
FROM facts f
GROUP BY player_id, report_date
