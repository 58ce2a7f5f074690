SELECT (loaded_at::DATE - sale_datetime::DATE)::INT AS days_late, count(*) AS line_count
FROM bakery_sales
GROUP BY days_late
