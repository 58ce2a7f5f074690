SELECT year_week,
       count(*) FILTER (idle = 0) AS active_customers,
       count(*) FILTER (idle_before IS NULL) AS new_customers,
       count(*) FILTER (idle = 0 AND idle_before = 0) AS retained_customers,
       count(*) FILTER (idle = 0 AND idle_before > 0) AS returned_customers,
       count(*) FILTER (idle = 1) AS lapsed_customers
FROM ({{customers/weekly_states}})
GROUP BY ALL
