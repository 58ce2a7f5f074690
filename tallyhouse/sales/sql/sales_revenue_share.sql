WITH shares AS (
    SELECT article, (sum(amount) * 100)::HUGEINT AS part, (sum(sum(amount)) OVER () * 100)::HUGEINT AS whole
    FROM ({{sales/lines}})
    WHERE year(sale_date) = 2022 AND month(sale_date) = 1
    GROUP BY article
)
-- Integer arithmetic, because dividing decimals gives a double.
SELECT article,
       ((sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0))
        )::DECIMAL(34, 0) * 0.01)::DECIMAL(38, 2) AS percentage_of_sales_revenue
FROM shares
