SELECT record_id, translate(salary, '$,', '') AS salary, translate(benefits, '$,', '') AS benefits
FROM salary_records
