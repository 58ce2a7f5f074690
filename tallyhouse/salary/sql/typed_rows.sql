WITH raw AS (SELECT * FROM salary_records) SELECT * FROM ({{salary/typed}})
