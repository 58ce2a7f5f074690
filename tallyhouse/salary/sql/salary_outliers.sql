WITH centred AS (
    SELECT record_id, job_title, salary, median(salary::DECIMAL(24, 4)) OVER title AS centre
    FROM ({{salary/typed_records}})
    WHERE job_title IS NOT NULL AND salary IS NOT NULL
    WINDOW title AS (PARTITION BY job_title)
    QUALIFY count(*) OVER title >= 10
), measured AS (
    SELECT *, median(abs(salary - centre)) OVER (PARTITION BY job_title) AS spread FROM centred
)
SELECT record_id, job_title, salary, centre::DOUBLE AS median_salary, spread::DOUBLE AS median_deviation
FROM measured
WHERE spread > 0 AND abs(salary - centre) > 6 * spread
