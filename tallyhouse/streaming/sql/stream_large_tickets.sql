WITH paused AS (
    SELECT *, sale_datetime - lag(sale_datetime) OVER (PARTITION BY ticket_number ORDER BY sale_datetime) AS pause
    FROM ({{sales/lines}})
    WHERE sale_datetime IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTES)
                  OVER (PARTITION BY ticket_number ORDER BY sale_datetime) AS visit
    FROM paused
)
SELECT ticket_number, min(sale_datetime) AS first_line_at, max(sale_datetime) AS last_line_at,
       count(article) AS number_of_article, sum(amount) AS revenue
FROM numbered
GROUP BY ticket_number, visit
HAVING count(article) >= 5
