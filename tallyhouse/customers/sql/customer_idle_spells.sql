WITH converted AS (
    SELECT customer_id, min(year_week) AS first_week FROM ({{customers/conversions}}) GROUP BY ALL
), idle AS (
    SELECT *, week_no - row_number() OVER (PARTITION BY customer_id ORDER BY week_no) AS island
    FROM converted
    JOIN ({{customers/numbered_weeks}}) ON year_week >= first_week
    ANTI JOIN ({{customers/orders}}) USING (customer_id, year_week)
)
SELECT customer_id, min(year_week) AS first_idle_week, max(year_week) AS last_idle_week,
       count(*)::INT AS idle_weeks, bool_and(week_no < last_no) AS came_back
FROM idle
GROUP BY customer_id, island
HAVING count(*) >= 4
