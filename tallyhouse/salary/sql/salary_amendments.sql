WITH cells AS (
    FROM ({{salary/elements}})
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (sector, last_name, first_name, salary, benefits, employer, job_title, pay_year))
)
SELECT resource_id, record_id, column_name,
       first(value ORDER BY fetched_at, fetch_id, record_position) AS old_value,
       last(value ORDER BY fetched_at, fetch_id, record_position) AS new_value,
       max(fetched_at) AS last_fetched_at
FROM cells
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
