SELECT unnest(range(7))::INT AS column_position,
       unnest(['ticket_number', 'article', 'quantity', 'unit_price', 'sale_date', 'sale_datetime', 'loaded_at'])
           AS column_name,
       unnest(['bigint', 'string', 'int', 'decimal(12,2)', 'date', 'timestamp_ntz', 'timestamp_ntz']) AS data_type,
       unnest([count(ticket_number), count(article), count(quantity), count(unit_price), count(sale_date),
               count(sale_datetime), count(loaded_at)]) AS non_null,
       count(*) AS row_count
FROM bakery_sales
