SELECT *,
       CASE WHEN json_type(element, '$._id') LIKE '%BIGINT' THEN try_cast(element ->> '_id' AS BIGINT) END AS record_id,
       element ->> 'Sector' AS sector,
       element ->> 'Last Name' AS last_name,
       element ->> 'First Name' AS first_name,
       element ->> 'Salary' AS salary,
       element ->> 'Benefits' AS benefits,
       element ->> 'Employer' AS employer,
       element ->> 'Job title' AS job_title,
       element ->> 'Year' AS pay_year
FROM (SELECT fetch_id, resource_id, fetched_at, generate_subscripts(records, 1)::INT AS record_position,
             unnest(records) AS element
      FROM ({{salary/fetches}}))
