SELECT customer_id, order_week, total_paid,
       lead(order_week) OVER (PARTITION BY customer_id ORDER BY order_week) AS next_order_week
FROM ({{customers/weekly_orders}})
