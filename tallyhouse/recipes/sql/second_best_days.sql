SELECT rung_up_on AS day, coalesce(sum(amount), 0) AS takings, sale_year
FROM ({{sales/lines}})
WHERE sale_datetime IS NOT NULL
GROUP BY rung_up_on, sale_year
QUALIFY rank() OVER (PARTITION BY sale_year ORDER BY takings DESC) = 2
