SELECT article, sum(quantity)::BIGINT AS total_volume
FROM bakery_sales
GROUP BY article
QUALIFY rank() OVER (ORDER BY total_volume DESC NULLS FIRST) = 2
