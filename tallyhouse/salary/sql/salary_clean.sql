SELECT record_id, sector, last_name, first_name, salary, benefits, employer, job_title, pay_year, is_valid
FROM ({{salary/typed_rows}})
