-- The including query supplies (column_name, value) rows as "cells".
SELECT column_name, sum(n)::BIGINT AS value_count, count(value) AS unique_count,
       first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
FROM (SELECT column_name, value, count(value) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
