SELECT * FROM fact_conversions ORDER BY conversion_channel NULLS LAST, conversion_date NULLS LAST, conversion_id
