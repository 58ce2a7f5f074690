WITH spans AS (
    SELECT customer_id, min(year_week) AS first_week, max(year_week) AS last_week
    FROM ({{customers/orders}})
    GROUP BY ALL
)
SELECT customer_id, year_week
FROM spans JOIN (SELECT DISTINCT year_week FROM dim_date) ON year_week BETWEEN first_week AND last_week
