SELECT article, max(unit_price) AS highest_unit_price, min(unit_price) AS lowest_unit_price
FROM bakery_sales
WHERE unit_price <> 0
GROUP BY ALL
ORDER BY article NULLS LAST
