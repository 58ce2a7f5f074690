SELECT dayofweek(sale_datetime)::INT AS sale_day,
       coalesce(sum(amount), 0) AS sales_revenue,
       count(DISTINCT rung_up_on)::INT AS trading_days,
       sales_revenue::DOUBLE / trading_days AS mean_daily_revenue,
       (rank() OVER (ORDER BY sales_revenue DESC))::INT AS sales_rank
FROM ({{sales/lines}})
WHERE sale_datetime IS NOT NULL
GROUP BY sale_day
