WITH daily AS (
    SELECT article,
           (((sum(amount) * 200)::HUGEINT + sum(quantity)) // (2 * sum(quantity))) / 100 AS price,
           sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY sale_date) AS unit_share
    FROM ({{sales/lines}})
    WHERE article IS NOT NULL AND sale_date IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY article, sale_date
)
SELECT article, count(*)::INT AS selling_days, regr_slope(ln(unit_share), ln(price)) AS elasticity,
       regr_intercept(ln(unit_share), ln(price)) AS intercept
FROM daily
GROUP BY ALL
HAVING count(*) >= 10 AND count(DISTINCT price) >= 2
