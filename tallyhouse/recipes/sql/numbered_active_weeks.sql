SELECT customer_id, order_week, total_paid,
       (row_number() OVER (PARTITION BY customer_id ORDER BY order_week))::INT AS active_week_no
FROM ({{customers/weekly_orders}})
