SELECT ticket_number, sale_year, sale_month, count(article) AS number_of_article
FROM ({{sales/lines}})
WHERE sale_year = 2022 AND sale_month = 8
GROUP BY ALL
HAVING count(article) >= 5
ORDER BY number_of_article, ticket_number
