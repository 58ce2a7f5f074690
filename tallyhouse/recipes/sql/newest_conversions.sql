SELECT * FROM (SELECT * FROM fact_conversions ORDER BY conversion_id DESC LIMIT 5) ORDER BY conversion_id
