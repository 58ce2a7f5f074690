SELECT * FROM fact_conversions ORDER BY conversion_id LIMIT 100 OFFSET 100
