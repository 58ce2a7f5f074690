SELECT fk_product, avg(price_paid) AS mean_paid FROM fact_orders GROUP BY ALL
