-- The distinct catalog payloads that are complete JSON objects.
SELECT DISTINCT sheet, payload AS doc
FROM reference_sheets
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
