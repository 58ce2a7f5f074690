SELECT customer_id, order_week, total_paid,
       sum(total_paid) OVER (PARTITION BY customer_id ORDER BY order_week) AS paid_so_far
FROM ({{customers/weekly_orders}})
