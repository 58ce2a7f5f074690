SELECT 'raw' AS stage, unnest(range(9))::INT AS column_position,
       unnest(['record_id', 'sector', 'last_name', 'first_name', 'salary', 'benefits', 'employer', 'job_title',
               'pay_year']) AS column_name,
       unnest(['bigint', 'string', 'string', 'string', 'string', 'string', 'string', 'string', 'string']) AS data_type,
       unnest([count(record_id), count(sector), count(last_name), count(first_name), count(salary),
               count(benefits), count(employer), count(job_title), count(pay_year)]) AS non_null,
       count(*) AS row_count
FROM salary_records
UNION ALL
SELECT 'clean', unnest(range(10))::INT,
       unnest(['record_id', 'sector', 'last_name', 'first_name', 'salary', 'benefits', 'employer', 'job_title',
               'pay_year', 'award_percentage']),
       unnest(['bigint', 'string', 'string', 'string', 'decimal(20,2)', 'decimal(20,2)', 'string', 'string', 'int',
               'decimal(10,3)']),
       unnest([count(record_id), count(sector), count(last_name), count(first_name), count(salary),
               count(benefits), count(employer), count(job_title), count(pay_year), count(award_percentage)]),
       count(*)
FROM ({{salary/typed_rows}})
