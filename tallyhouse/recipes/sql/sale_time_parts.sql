SELECT ticket_number, sale_year, sale_month, day(sale_datetime)::INT AS sale_day,
       hour(sale_datetime)::INT AS sale_hour, minute(sale_datetime)::INT AS sale_minute
FROM ({{sales/lines}})
