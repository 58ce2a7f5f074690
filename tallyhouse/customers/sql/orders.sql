SELECT fact_orders.*, customer_id, year_week
FROM fact_orders JOIN dim_customer ON sk_customer = fk_customer JOIN dim_date ON sk_date = fk_order_date
