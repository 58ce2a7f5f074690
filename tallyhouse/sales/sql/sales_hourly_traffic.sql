WITH visit_lines AS (
    SELECT *, min(sale_datetime) OVER (PARTITION BY ticket_number, rung_up_on) AS started_at
    FROM ({{sales/lines}})
    WHERE sale_datetime IS NOT NULL
)
SELECT dayofweek(started_at)::INT AS sale_day, hour(started_at)::INT AS sale_hour,
       count(DISTINCT (ticket_number, rung_up_on)) AS visits, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue,
       revenue::DOUBLE / visits AS revenue_per_visit
FROM visit_lines
GROUP BY sale_day, sale_hour
