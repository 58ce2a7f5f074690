SELECT article, sum(quantity)::BIGINT AS units, sum(amount) AS revenue FROM ({{sales/lines}}) GROUP BY ALL
