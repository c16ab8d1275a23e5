-- The values of five text fields, with spellings that differ only in ASCII case taken as one.
WITH counted AS (
    SELECT field_name, spelling, count(*) AS uses
    FROM (UNPIVOT lab_orders ON product, panel, plan_type, plan_name, claim_status INTO NAME field_name VALUE spelling)
    WHERE spelling <> '' GROUP BY ALL
)
SELECT field_name, translate(spelling, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS match_key,
       first(spelling ORDER BY uses DESC, spelling) AS suggestion, count(*) AS spellings, sum(uses)::BIGINT AS order_count
FROM counted
GROUP BY field_name, match_key
