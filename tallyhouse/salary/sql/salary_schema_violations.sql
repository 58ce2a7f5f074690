WITH records AS ({{salary/typed_records}}), texts AS (
    UNPIVOT (SELECT record_id, sector, last_name, first_name, employer, job_title FROM records)
    ON COLUMNS(* EXCLUDE record_id) INTO NAME column_name VALUE raw_value
)
SELECT record_id, column_name, 'too_long' AS violation, raw_value FROM texts WHERE len(raw_value) > 255
UNION ALL SELECT record_id, 'salary', 'bad_number', raw_salary FROM records WHERE bad_salary
UNION ALL SELECT record_id, 'benefits', 'bad_number', raw_benefits FROM records WHERE bad_benefits
UNION ALL SELECT record_id, 'pay_year', 'bad_number', raw_year FROM records WHERE bad_year
UNION ALL SELECT record_id, 'award_percentage', 'overflow', NULL FROM records WHERE thousandths >= 10000000000
