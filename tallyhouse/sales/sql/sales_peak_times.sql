WITH minutes AS (
    SELECT article, hour(sale_datetime)::INT AS sale_hour, minute(sale_datetime)::INT AS sale_minute,
           sum(quantity)::BIGINT AS total_sale
    FROM bakery_sales
    WHERE article = 'TRADITIONAL BAGUETTE'
    GROUP BY ALL
)
SELECT *, (rank() OVER (ORDER BY total_sale DESC NULLS FIRST))::INT AS sales_rank
FROM minutes
QUALIFY sales_rank <= 3
