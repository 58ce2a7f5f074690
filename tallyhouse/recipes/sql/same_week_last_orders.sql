WITH weeks AS (
    SELECT customer_id, o.year_week, max(calendar_date) AS last_order_day
    FROM ({{customers/orders}}) o JOIN dim_date ON sk_date = fk_order_date
    GROUP BY ALL
)
SELECT conversion_id, c.year_week, last_order_day
FROM ({{customers/conversions}}) c
JOIN dim_date ON sk_date = fk_conversion_date
LEFT JOIN weeks w ON w.customer_id = c.customer_id AND w.year_week = c.year_week AND last_order_day >= calendar_date
