SELECT customer_id, order_week, total_paid,
       (rank() OVER (PARTITION BY customer_id ORDER BY total_paid DESC NULLS FIRST))::INT AS week_rank
FROM ({{customers/weekly_orders}})
