WITH twelfths AS (
    SELECT record_id, salary, (abs(salary) * 100)::HUGEINT AS cents,
           cents // 12 + CASE WHEN cents % 12 = 6 THEN cents // 12 % 2 ELSE (cents % 12 > 6)::INT END AS rounded
    FROM ({{salary/typed_rows}})
)
SELECT record_id, ((sign(salary) * rounded)::DECIMAL(24, 0) * 0.01)::DECIMAL(38, 2) AS monthly_salary FROM twelfths
