SELECT DISTINCT ON (resource_id, record_id)
       resource_id, record_id, sector, last_name, first_name, salary, benefits, employer, job_title, pay_year,
       fetch_id, fetched_at
FROM ({{salary/elements}})
WHERE record_id IS NOT NULL
ORDER BY resource_id, record_id, fetched_at DESC, fetch_id DESC, record_position DESC
