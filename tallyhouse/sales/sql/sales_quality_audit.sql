WITH judged AS (
    SELECT ticket_number, MAP {
        'null_article': article IS NULL,
        'null_quantity': quantity IS NULL,
        'null_price': unit_price IS NULL,
        'null_time': sale_date IS NULL OR sale_datetime IS NULL,
        'date_mismatch': sale_date <> sale_datetime::DATE,
        'negative_quantity': quantity < 0,
        'non_positive_price': unit_price <= 0,
        'repeated_line': count(*) OVER copies > 1,
        'price_outlier': article IS NOT NULL AND unit_price > 10 * median(
            CASE WHEN unit_price > 0 THEN unit_price::DECIMAL(15, 3) END) OVER (PARTITION BY article)
    } AS fails
    FROM bakery_sales
    WINDOW copies AS (PARTITION BY ticket_number, article, quantity, unit_price, sale_date, sale_datetime)
), failures AS (
    SELECT ticket_number, unnest(map_keys(fails)) AS check_name, unnest(map_values(fails)) AS failed FROM judged
), checks AS (
    SELECT unnest(['null_article', 'null_quantity', 'null_price', 'null_time', 'date_mismatch',
                   'negative_quantity', 'non_positive_price', 'repeated_line', 'price_outlier']) AS check_name
)
SELECT check_name, count(ticket_number) AS failing_lines, count(DISTINCT ticket_number) AS failing_tickets
FROM checks LEFT JOIN (SELECT * FROM failures WHERE failed) USING (check_name)
GROUP BY ALL
