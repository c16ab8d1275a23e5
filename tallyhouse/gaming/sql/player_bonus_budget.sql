-- Reinvestment so far and the next bonus of each player who has wagered.
-- uses: local_wagers, local_entries
WITH totals AS (
    SELECT player_id, sum(gross)::DECIMAL(28,2) AS ggr,
           count(DISTINCT report_date) FILTER (stake > 0) AS activity_days,
           count(DISTINCT report_date) FILTER (stake > 0 AND product_line = 'SBOOK') AS sports_days,
           count(DISTINCT report_date) FILTER (stake > 0 AND product_line <> 'SBOOK') AS casino_days,
           (SELECT coalesce(sum(bonus), 0) FROM local_entries e WHERE e.player_id = w.player_id)::DECIMAL(28,2)
               AS bonus_issued
    FROM local_wagers w WHERE is_settled GROUP BY player_id
)
SELECT *, bonus_issued::DOUBLE / nullif(ggr, 0) AS reinvestment,
       CASE WHEN ggr <> 0 THEN greatest(5, least(100, floor(0.25 * ggr - bonus_issued)))::INTEGER END AS next_bonus
FROM totals
