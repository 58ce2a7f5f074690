SELECT * FROM salary_records ORDER BY record_id LIMIT 2000 OFFSET 0
