SELECT year_week FROM dim_date GROUP BY ALL HAVING min(calendar_date) <= DATE '2023-06-28' ORDER BY ALL
