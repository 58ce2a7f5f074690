WITH days AS (
    SELECT sale_year, sale_month, rung_up_on, coalesce(sum(amount), 0) AS takings
    FROM ({{sales/lines}})
    WHERE sale_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT sale_year, sale_month, count(*)::INT AS trading_days, sum(takings) AS total_revenue,
       avg(takings) AS mean_daily_revenue, first(rung_up_on ORDER BY takings DESC, rung_up_on) AS best_day
FROM days
GROUP BY ALL
