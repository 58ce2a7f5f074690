WITH daily AS (
    SELECT article, sale_date, unit_price
    FROM bakery_sales
    WHERE article IS NOT NULL AND sale_date IS NOT NULL AND unit_price > 0
    GROUP BY article, sale_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY article, sale_date ORDER BY count(*) DESC, unit_price DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY article ORDER BY sale_date)
            - row_number() OVER (PARTITION BY article, unit_price ORDER BY sale_date) AS island
    FROM daily
), runs AS (
    SELECT article, unit_price, island, min(sale_date) AS valid_from, count(*)::INT AS selling_days
    FROM islands
    GROUP BY ALL
)
SELECT article, valid_from, lead(valid_from) OVER history AS valid_to, unit_price,
       lag(unit_price) OVER history AS previous_price, selling_days
FROM runs
WINDOW history AS (PARTITION BY article ORDER BY valid_from)
