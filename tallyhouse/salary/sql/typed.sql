-- The including query supplies the raw rows as "raw".
WITH stripped AS (
    SELECT *, trim(translate(salary, '$,', ''), ' ') AS salary_text,
           trim(translate(benefits, '$,', ''), ' ') AS benefits_text, trim(pay_year, ' ') AS year_text
    FROM raw
), parsed AS (
    SELECT * RENAME (salary AS raw_salary, benefits AS raw_benefits, pay_year AS raw_year),
           CASE WHEN regexp_full_match(salary_text, '[+-]?[0-9]{1,18}([.][0-9]{1,2})?')
                THEN salary_text::DECIMAL(20, 2) END AS salary,
           CASE WHEN regexp_full_match(benefits_text, '[+-]?[0-9]{1,18}([.][0-9]{1,2})?')
                THEN benefits_text::DECIMAL(20, 2) END AS benefits,
           CASE WHEN regexp_full_match(year_text, '[0-9]{1,9}') THEN year_text::INT END AS pay_year
    FROM stripped
), divided AS (
    SELECT *, (abs(benefits) * 10000000)::HUGEINT AS top, nullif((abs(salary) * 100)::HUGEINT, 0) AS bottom,
           top // bottom + CASE WHEN 2 * (top % bottom) = bottom THEN top // bottom % 2
                                ELSE (2 * (top % bottom) > bottom)::INT END AS thousandths
    FROM parsed
)
SELECT *,
       CASE WHEN thousandths < 10000000000
            THEN ((sign(benefits) * sign(salary) * thousandths)::BIGINT * 0.001)::DECIMAL(10, 3)
       END AS award_percentage,
       coalesce(salary_text <> '' AND salary IS NULL, false) AS bad_salary,
       coalesce(benefits_text <> '' AND benefits IS NULL, false) AS bad_benefits,
       coalesce(year_text <> '' AND pay_year IS NULL, false) AS bad_year,
       NOT (bad_salary OR bad_benefits OR bad_year) AS is_valid,
       is_valid AND coalesce(thousandths < 10000000000, true)
                AND greatest(0, len(sector), len(last_name), len(first_name), len(employer), len(job_title)) <= 255
           AS fits
FROM divided
