-- Every value of every distinct exported row, as text.
SELECT table_name, row_id, content ->> 'kind' AS kind, column_name, content ->> column_name AS value
FROM (
    SELECT *, unnest(json_keys(content)) AS column_name
    FROM (SELECT DISTINCT * FROM delivered_rows WHERE table_name <> 'desk_request'))
