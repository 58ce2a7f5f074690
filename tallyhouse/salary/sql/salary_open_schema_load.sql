WITH objects AS (
    SELECT fetch_id, record_position, element::MAP(VARCHAR, JSON) AS fields
    FROM ({{salary/elements}}) WHERE json_type(element) = 'OBJECT'
)
SELECT fetch_id, record_position, field_name, fields[field_name] ->> '$' AS field_value
FROM objects, (SELECT DISTINCT unnest(map_keys(fields)) AS field_name FROM objects)
