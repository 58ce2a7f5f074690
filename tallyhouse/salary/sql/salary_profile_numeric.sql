WITH cells AS (
    SELECT unnest(['record_id', 'salary', 'benefits', 'pay_year', 'award_percentage']) AS column_name,
           unnest([record_id::DOUBLE, salary, benefits, pay_year, award_percentage]) AS value
    FROM (SELECT 1) LEFT JOIN ({{salary/typed_rows}}) ON true
)
{{salary/numeric_figures}}
