WITH names AS (
    SELECT article, count(*) AS line_count,
           lower(regexp_replace(trim(strip_accents(article), ' '), ' +', ' ', 'g')) AS plain
    FROM bakery_sales
    WHERE article IS NOT NULL
    GROUP BY article
)
SELECT article, line_count,
       first_value(article) OVER (PARTITION BY plain ORDER BY line_count DESC, article) AS standard_article,
       count(*) OVER (PARTITION BY plain) AS spellings
FROM names
