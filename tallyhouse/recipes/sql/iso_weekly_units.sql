SELECT isoyear(sale_datetime)::INT AS iso_year, weekofyear(sale_datetime)::INT AS iso_week,
       sum(quantity)::BIGINT AS units
FROM bakery_sales
GROUP BY ALL
