SELECT record_id, pay_year, employer, last_name, first_name, job_title, salary,
       (rank() OVER (PARTITION BY employer, pay_year ORDER BY salary DESC))::INT AS salary_rank
FROM ({{salary/typed_records}})
WHERE employer IS NOT NULL AND pay_year IS NOT NULL AND salary IS NOT NULL
QUALIFY salary_rank <= 3
