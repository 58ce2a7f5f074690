WITH volumes AS (
    SELECT sale_date, article, sum(quantity)::BIGINT AS article_volume,
           (sum(sum(quantity)) OVER (PARTITION BY sale_date))::BIGINT AS total_volume
    FROM bakery_sales
    WHERE sale_date IS NOT NULL
    GROUP BY sale_date, article
)
SELECT *, {{sales/rounded_order_rate}} AS order_rate FROM volumes
