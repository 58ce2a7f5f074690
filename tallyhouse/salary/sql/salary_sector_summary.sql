SELECT pay_year, sector, count(*) AS employees, sum(salary) AS total_salary,
       coalesce(sum(benefits), 0) AS total_benefits, avg(salary) AS mean_salary,
       quantile_cont(salary::DOUBLE, 0.5) AS median_salary, quantile_cont(salary::DOUBLE, 0.9) AS p90_salary
FROM ({{salary/typed_records}})
WHERE pay_year IS NOT NULL AND salary > 0
GROUP BY ALL
