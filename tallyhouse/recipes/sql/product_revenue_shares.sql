SELECT fk_product, sum(price_paid) AS revenue,
       revenue::DOUBLE / (SELECT nullif(sum(price_paid), 0) FROM fact_orders) AS revenue_share
FROM fact_orders
GROUP BY fk_product
