SELECT sale_year, sale_month, count(*) AS line_count,
       avg((loaded_at - sale_datetime <= INTERVAL 1 HOUR)::INT) AS share_within_1h,
       avg((loaded_at - sale_datetime <= INTERVAL 1 DAY)::INT) AS share_within_1d,
       avg((loaded_at - sale_datetime <= INTERVAL 7 DAYS)::INT) AS share_within_7d,
       avg((loaded_at - sale_datetime <= INTERVAL 30 DAYS)::INT) AS share_within_30d,
       max(loaded_at::DATE - rung_up_on)::INT AS longest_delay_days
FROM ({{sales/lines}})
WHERE sale_datetime IS NOT NULL
GROUP BY ALL
