WITH cells AS (
    SELECT unnest(['sector', 'last_name', 'first_name', 'salary', 'benefits', 'employer', 'job_title', 'pay_year'])
               AS column_name,
           unnest([sector, last_name, first_name, salary, benefits, employer, job_title, pay_year]) AS value
    FROM (SELECT 1) LEFT JOIN salary_records ON true
)
{{salary/text_figures}}
