SELECT article, sum(quantity)::BIGINT AS units, rank() OVER (ORDER BY units DESC NULLS FIRST) AS sales_rank
FROM bakery_sales
GROUP BY article
