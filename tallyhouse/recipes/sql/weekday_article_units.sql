SELECT article, dayofweek(sale_datetime)::INT AS sale_day, sum(quantity)::BIGINT AS units
FROM bakery_sales
GROUP BY ALL
