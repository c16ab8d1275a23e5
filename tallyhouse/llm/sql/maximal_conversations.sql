-- The conversations that no longer one starts with. Of equal ones, the smallest id.
WITH turns AS (
    SELECT DISTINCT conv_id, coalesce(turn, -1) AS turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
),
histories AS (
    SELECT conv_id, list(role || ':' || sha256(text) ORDER BY turn, role, sha256(text)) AS history FROM turns GROUP BY conv_id
),
continued AS (SELECT unnest([history[1:n] FOR n IN range(1, len(history))]) AS history FROM histories)
SELECT min(conv_id) AS conv_id, len(history) AS n_turns, count(*) AS n_copies
FROM histories ANTI JOIN continued USING (history)
GROUP BY history
