SELECT rung_up_on AS day, coalesce(sum(amount), 0)::DECIMAL(31, 2) AS takings
FROM ({{sales/lines}})
WHERE sale_datetime IS NOT NULL
GROUP BY ALL
