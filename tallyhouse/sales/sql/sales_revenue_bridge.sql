WITH articles AS (
    -- This year's units at last year's mean price, rounded to cents in integer arithmetic.
    SELECT *, CASE WHEN units > 0 AND prior_units > 0
                   THEN (sign(prior_revenue) * (((abs(prior_revenue) * 200)::HUGEINT * units + prior_units)
                                                // (2 * prior_units)))::DECIMAL(34, 0) * 0.01 END AS at_prior_price
    FROM ({{sales/sales_year_over_year}})
), months AS (
    SELECT sale_year, sale_month, sum(revenue) AS earned,
           coalesce(sum(at_prior_price - prior_revenue), 0) AS volume_effect,
           coalesce(sum(revenue - at_prior_price), 0) AS price_effect
    FROM articles
    GROUP BY ALL
)
SELECT m.sale_year, m.sale_month, p.earned AS prior_revenue, m.volume_effect, m.price_effect,
       m.earned - p.earned - m.volume_effect - m.price_effect AS range_effect, m.earned AS revenue
FROM months m JOIN months p ON p.sale_month = m.sale_month AND p.sale_year = m.sale_year - 1
