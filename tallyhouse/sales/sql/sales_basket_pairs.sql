WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY article) AS baskets FROM ({{sales/basket_items}})
), pairs AS (
    SELECT a.article AS article_a, b.article AS article_b, count(*) AS pair_baskets,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM items a JOIN items b ON a.ticket_number = b.ticket_number AND a.article < b.article
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *, pair_baskets / baskets_a AS confidence_a_to_b, pair_baskets / baskets_b AS confidence_b_to_a,
       pair_baskets * (SELECT count(DISTINCT ticket_number) FROM items) / (baskets_a * baskets_b) AS lift
FROM pairs
