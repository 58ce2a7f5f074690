WITH named AS (
    SELECT record_id, pay_year, salary,
           [coalesce(lower(regexp_replace(trim(part, ' '), ' +', ' ', 'g')), '')
            FOR part IN [employer, last_name, first_name]] AS person
    FROM ({{salary/typed_records}})
    WHERE pay_year IS NOT NULL AND salary > 0
), sole AS (
    SELECT * FROM named WHERE NOT list_contains(person, '') QUALIFY count(*) OVER (PARTITION BY person, pay_year) = 1
)
SELECT r.record_id, p.record_id AS prior_record_id, r.pay_year, r.salary, p.salary AS prior_salary,
       (r.salary - p.salary)::DOUBLE / p.salary AS raise_rate
FROM sole r JOIN sole p ON p.person = r.person AND p.pay_year = r.pay_year - 1
