WITH revenues AS (
    SELECT sale_year, article, sum(amount) AS revenue
    FROM ({{sales/lines}})
    WHERE article IS NOT NULL AND sale_datetime IS NOT NULL
    GROUP BY ALL
    HAVING sum(amount) > 0
), running AS (
    SELECT *, (row_number() OVER ranked)::INT AS revenue_position, sum(revenue) OVER ranked AS so_far,
           sum(revenue) OVER (PARTITION BY sale_year) AS whole
    FROM revenues
    WINDOW ranked AS (PARTITION BY sale_year ORDER BY revenue DESC, article)
)
SELECT sale_year, article, revenue, revenue_position, so_far::DOUBLE / whole AS cum_share,
       CASE WHEN (so_far - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM running
