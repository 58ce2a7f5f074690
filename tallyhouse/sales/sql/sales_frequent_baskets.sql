WITH RECURSIVE items AS ({{sales/basket_items}}), limits AS (
    SELECT count(DISTINCT ticket_number) AS all_baskets, greatest(5, (all_baskets + 999) // 1000) AS needed
    FROM items
), occurrences AS (
    SELECT DISTINCT ticket_number, []::VARCHAR[] AS articles FROM items
    UNION ALL
    SELECT ticket_number, list_append(articles, article)
    FROM occurrences JOIN items USING (ticket_number)
    WHERE len(articles) = 0 OR article > articles[-1]
    QUALIFY count(*) OVER (PARTITION BY articles, article) >= (SELECT needed FROM limits)
)
SELECT articles, len(articles)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT all_baskets FROM limits) AS support
FROM occurrences
WHERE len(articles) > 0
GROUP BY articles
