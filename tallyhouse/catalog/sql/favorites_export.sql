-- Each enabled user's favourites by kind.
-- uses: catalog_documents
WITH users AS (
    SELECT doc ->> '$.id' AS user_id, doc ->> '$.email' AS email FROM catalog_documents
    WHERE sheet = 'catalog_user' AND (doc ->> '$.is_disabled') IS DISTINCT FROM 'true'
),
contents AS (
    SELECT doc ->> '$.id' AS content_id, doc ->> '$.name' AS name,
           CASE doc ->> '$.content_type' WHEN 'dashboard' THEN 'dashboard' WHEN 'homepage' THEN 'board'
                                         WHEN 'look' THEN 'look' END AS content_kind
    FROM catalog_documents WHERE sheet = 'catalog_content'
),
favorites AS (
    SELECT doc ->> '$.user_id' AS user_id, doc ->> '$.content_metadata_id' AS content_id
    FROM catalog_documents WHERE sheet = 'catalog_favorite'
)
SELECT email, content_kind, list_sort(list(DISTINCT name)) AS content_names, count(DISTINCT name)::INTEGER AS name_count
FROM favorites JOIN users USING (user_id) JOIN contents USING (content_id)
WHERE email <> '' AND name IS NOT NULL AND content_kind IS NOT NULL
GROUP BY email, content_kind
