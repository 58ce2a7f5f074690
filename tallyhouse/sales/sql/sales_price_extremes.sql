WITH priced AS (SELECT DISTINCT article, unit_price FROM bakery_sales WHERE unit_price <> 0)
SELECT 'highest' AS extreme, * FROM priced WHERE unit_price = (SELECT max(unit_price) FROM priced)
UNION ALL
SELECT 'lowest', * FROM priced WHERE unit_price = (SELECT min(unit_price) FROM priced)
