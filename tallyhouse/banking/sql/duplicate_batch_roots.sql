-- The original at the end of each chain of duplicate marks.
WITH RECURSIVE batches AS (
    SELECT batch_id, min(duplicate_of_batch_id) AS parent, coalesce(sum(paid), 0) AS total
    FROM remittances GROUP BY batch_id
),
links AS (SELECT * FROM batches WHERE parent IS NOT NULL),
walk (batch_id, reached, passed) AS (
    SELECT batch_id, parent, [batch_id] FROM links
    UNION ALL
    SELECT w.batch_id, l.parent, list_append(passed, reached)
    FROM walk w JOIN links l ON l.batch_id = reached
    WHERE NOT list_contains(passed, reached)
),
ends AS (SELECT * FROM walk WHERE reached NOT IN (SELECT batch_id FROM links))
SELECT l.batch_id, reached AS root_batch_id, len(passed)::INTEGER AS depth,
       CASE WHEN reached IS NULL THEN 'cycle' WHEN root.batch_id IS NULL THEN 'missing'
            WHEN root.total = l.total THEN 'same' ELSE 'differs' END AS verdict
FROM links l
LEFT JOIN ends e ON e.batch_id = l.batch_id
LEFT JOIN batches root ON root.batch_id = reached
