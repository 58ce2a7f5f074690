WITH objects AS (
    SELECT resource_id, element FROM ({{salary/elements}}) WHERE json_type(element) = 'OBJECT'
), lists AS (
    SELECT resource_id, count(*) AS record_count FROM objects GROUP BY ALL
), expected AS (
    SELECT resource_id, true AS is_declared,
           unnest(['_id', 'Sector', 'Last Name', 'First Name', 'Salary', 'Benefits', 'Employer', 'Job title', 'Year'])
               AS field_name
    FROM lists
), sent AS (
    SELECT resource_id, field_name, count(*) AS with_key, count(fields[field_name]) AS with_value
    FROM (SELECT resource_id, element::MAP(VARCHAR, VARCHAR) AS fields, unnest(json_keys(element)) AS field_name
          FROM objects)
    GROUP BY ALL
)
SELECT resource_id, field_name, coalesce(is_declared, false) AS declared, record_count,
       coalesce(with_key, 0) AS with_key, coalesce(with_value, 0) AS with_value
FROM expected FULL JOIN sent USING (resource_id, field_name) JOIN lists USING (resource_id)
