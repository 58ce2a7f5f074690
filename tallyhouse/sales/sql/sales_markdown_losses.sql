WITH charged AS (
    SELECT *, count(*) OVER (PARTITION BY article, sale_date, unit_price) AS lines
    FROM bakery_sales
    WHERE article IS NOT NULL AND sale_date IS NOT NULL AND unit_price > 0
), compared AS (
    SELECT *, first_value(unit_price) OVER (PARTITION BY article, sale_date ORDER BY lines DESC, unit_price DESC)
              - unit_price AS reduction
    FROM charged
)
SELECT article, year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month,
       sum(quantity)::BIGINT AS units, (sum(quantity) FILTER (reduction > 0))::BIGINT AS marked_down_units,
       sum(quantity::DECIMAL(24, 0) * reduction) FILTER (reduction > 0) AS revenue_given_up,
       marked_down_units / units AS marked_down_share
FROM compared
WHERE quantity > 0
GROUP BY article, sale_year, sale_month
HAVING marked_down_units > 0
