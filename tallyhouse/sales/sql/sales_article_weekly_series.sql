WITH days AS (
    SELECT calendar_date AS sale_date, min(year_week) AS year_week FROM dim_date GROUP BY calendar_date
), sold AS (
    SELECT article, year_week, sum(quantity) AS units, sum(amount) AS revenue
    FROM ({{sales/lines}}) JOIN days USING (sale_date)
    WHERE article IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT article, min(year_week) AS first_week, max(year_week) AS last_week FROM sold GROUP BY ALL
), filled AS (
    SELECT article, year_week, coalesce(units, 0)::BIGINT AS units, coalesce(revenue, 0) AS revenue
    FROM spans
    JOIN (SELECT DISTINCT year_week FROM dim_date) ON year_week BETWEEN first_week AND last_week
    LEFT JOIN sold USING (article, year_week)
)
SELECT *, sum(revenue) OVER (PARTITION BY article ORDER BY year_week) AS cum_revenue,
       avg(units) OVER (PARTITION BY article ORDER BY year_week ROWS 3 PRECEDING) AS mean_units_4w
FROM filled
