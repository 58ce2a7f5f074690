SELECT order_number, strftime(order_date, '%Y-%m-%d') AS order_day FROM fact_orders
