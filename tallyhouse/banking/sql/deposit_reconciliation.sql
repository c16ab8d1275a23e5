-- Every deposit with its source, variance and verdict.
-- uses: bank_feeds_consolidate, card_gateway_deposits, counted_matches
WITH deposits AS (
    SELECT line_id, deposit_date, deposit_amount::DECIMAL(28,2) AS deposit_amount
    FROM bank_feeds_consolidate
    WHERE line_id NOT IN (SELECT line_id FROM bank_lines WHERE transfer_id IS NOT NULL)
      AND coalesce(type_code, '') NOT IN ('475', '495', '555', '661', '699')
    UNION ALL
    SELECT line_id, deposit_date, deposit_amount FROM card_gateway_deposits
),
explained AS (
    SELECT line_id, deposit_date, deposit_amount, match_source, count(priority) AS match_count,
           coalesce(sum(recorded), 0)::DECIMAL(28,2) AS recorded,
           coalesce(max(adjustment), 0)::DECIMAL(28,2) AS adjustment
    FROM deposits LEFT JOIN counted_matches USING (line_id)
    WHERE year(deposit_date) > 2017
    GROUP BY ALL
)
SELECT *, (deposit_amount - recorded + adjustment)::DECIMAL(28,2) AS variance,
       CASE WHEN match_source IS NULL OR deposit_amount IS NULL THEN 'Unmatched'
            WHEN abs(deposit_amount - recorded + adjustment) < 5 THEN 'Matched No Var'
            ELSE 'Matched With Var' END AS match_type
FROM explained
