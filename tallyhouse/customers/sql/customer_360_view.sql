WITH spine AS ({{customers/week_spine}})
SELECT * FROM ({{customers/lifecycle_rows}})
ORDER BY customer_id, conversion_date NULLS LAST, order_week
