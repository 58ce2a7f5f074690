SELECT record_id, salary, benefits, pay_year, bad_salary, bad_benefits, bad_year AS bad_pay_year
FROM ({{salary/typed_rows}})
