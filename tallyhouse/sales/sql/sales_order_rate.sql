SELECT sale_year, sale_month,
       (sum(quantity) FILTER (article = 'BANETTE'))::BIGINT AS article_volume,
       sum(quantity)::BIGINT AS total_volume,
       {{sales/rounded_order_rate}} AS order_rate
FROM ({{sales/lines}})
WHERE sale_year = 2022
GROUP BY sale_year, sale_month
HAVING count(*) FILTER (article = 'BANETTE') > 0
ORDER BY sale_month
