SELECT year(order_date)::INT AS order_year, fk_product, sum(price_paid) AS revenue,
       (rank() OVER (PARTITION BY order_year ORDER BY revenue DESC NULLS FIRST))::INT AS revenue_rank
FROM fact_orders
GROUP BY order_year, fk_product
QUALIFY revenue_rank <= 3
