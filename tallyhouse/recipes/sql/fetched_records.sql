PIVOT (
    SELECT fetch_id, record_position, field_value,
           concat(field_name, '_' || nullif(dense_rank() OVER namesakes, 1)) AS column_name
    FROM (SELECT *, count(field_value) OVER (PARTITION BY field_name) AS uses FROM ({{salary/salary_open_schema_load}}))
    WINDOW namesakes AS (PARTITION BY lower(field_name) ORDER BY uses DESC, field_name)
) ON column_name USING first(field_value) GROUP BY fetch_id, record_position
