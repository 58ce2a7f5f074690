SELECT year_week, row_number() OVER (ORDER BY year_week) AS week_no, count(*) OVER () AS last_no
FROM ({{customers/week_spine}})
