WITH raw AS (SELECT DISTINCT * FROM salary_records) SELECT * FROM ({{salary/typed}})
