WITH raw AS (
    SELECT * EXCLUDE (record_id), coalesce(trim(element ->> '_id', ' '), '') AS id_text
    FROM ({{salary/elements}})
    WHERE json_type(element) = 'OBJECT'
)
SELECT fetch_id, resource_id, try_cast(id_text AS BIGINT) AS record_id, sector, last_name, first_name, salary,
       benefits, employer, job_title, pay_year, award_percentage
FROM ({{salary/typed}})
WHERE fits AND regexp_full_match(id_text, '[0-9]{0,9}')
