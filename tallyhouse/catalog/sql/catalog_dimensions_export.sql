-- One row per model, explore and dimension of the warehouse project.
-- uses: catalog_documents
SELECT doc ->> '$.name' AS model_name, explore ->> '$.name' AS explore_name,
       unnest(json_extract(explore, '$.fields.dimensions[*]')) ->> '$.name' AS dimension_name
FROM (
    SELECT doc, unnest(json_extract(doc, '$.explores[*]')) AS explore
    FROM catalog_documents WHERE sheet = 'catalog_model' AND (doc ->> '$.project_name') = 'warehouse'
)
