SELECT * FROM salary_records QUALIFY row_number() OVER (ORDER BY record_id DESC) <= 5 ORDER BY record_id
