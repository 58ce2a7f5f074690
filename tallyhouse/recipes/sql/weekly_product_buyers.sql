SELECT year_week, product_name, count(DISTINCT customer_id) AS buyers, sum(price_paid) AS revenue
FROM ({{customers/orders}}) JOIN dim_product ON sk_product = fk_product
GROUP BY ALL
