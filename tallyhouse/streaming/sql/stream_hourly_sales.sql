SELECT date_trunc('hour', sale_datetime) AS hour_start, article, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, sum(amount) AS revenue,
       count(*) FILTER (loaded_at - sale_datetime > INTERVAL 24 HOURS) AS late_lines
FROM ({{sales/lines}})
WHERE sale_datetime IS NOT NULL
GROUP BY ALL
