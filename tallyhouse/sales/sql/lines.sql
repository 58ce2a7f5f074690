SELECT *,
       quantity::DECIMAL(24, 0) * unit_price AS amount,
       year(sale_datetime)::INT AS sale_year,
       month(sale_datetime)::INT AS sale_month,
       sale_datetime::DATE AS rung_up_on
FROM bakery_sales
