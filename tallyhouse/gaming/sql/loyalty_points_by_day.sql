-- Loyalty points earned, granted and spent per player and local day.
-- uses: local_wagers, local_entries
WITH facts AS (
    SELECT player_id, report_date, product_line, points FROM local_wagers WHERE game_code IS NOT NULL
    UNION ALL BY NAME
    SELECT player_id, report_date, kind, amount
    FROM local_entries WHERE kind IN ('POINTS_CREDIT', 'POINTS_DEBIT', 'STORE_PURCHASE')
)
SELECT player_id, report_date,
       coalesce(sum(points) FILTER (product_line = 'SBOOK'), 0)::BIGINT AS sports_points,
       coalesce(sum(points) FILTER (product_line <> 'SBOOK'), 0)::BIGINT AS casino_points,
       (coalesce(sum(amount) FILTER (kind = 'POINTS_CREDIT'), 0)
        - coalesce(sum(amount) FILTER (kind = 'POINTS_DEBIT'), 0))::DECIMAL(28,2) AS granted,
       (sports_points + casino_points + granted)::DECIMAL(28,2) AS points_issued,
       coalesce(sum(amount) FILTER (kind = 'STORE_PURCHASE'), 0)::DECIMAL(28,2) AS points_used
FROM facts
GROUP BY player_id, report_date
