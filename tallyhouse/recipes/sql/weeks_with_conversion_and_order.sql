SELECT *
FROM (SELECT customer_id, year_week, count(*) AS conversions FROM ({{customers/conversions}}) GROUP BY ALL)
JOIN (SELECT customer_id, year_week, count(*) AS order_rows FROM ({{customers/orders}}) GROUP BY ALL)
USING (customer_id, year_week)
