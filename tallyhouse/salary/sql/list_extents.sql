-- Per list, the pages tried in search of its end, the size that they announce, and whether the end is known.
WITH waves(earlier, tried) AS (
    VALUES (0, 1), (1, 8), (8, 64) UNION ALL SELECT 64::BIGINT << n, 128::BIGINT << n FROM range(56) AS doublings(n)
), pages AS (
    SELECT resource_id AS list_id, page_no, page_offset, page_limit, total, len(records) AS size
    FROM ({{salary/list_pages}})
), seen AS (
    SELECT resource_id, earlier, tried, arg_min(total, page_no) FILTER (total IS NOT NULL) AS list_total,
           min(page_offset + size) FILTER (size < page_limit) AS first_end,
           max(page_offset + size) FILTER (size > 0) AS last_end,
           count(*) FILTER (size > 0 AND page_limit > 0 AND page_no >= earlier) AS new_pages
    FROM (SELECT DISTINCT resource_id FROM salary_pages) CROSS JOIN waves
    LEFT JOIN pages ON list_id = resource_id AND page_no < tried
    GROUP BY ALL
)
SELECT DISTINCT ON (resource_id) resource_id, tried, list_total,
       list_total IS NOT NULL OR coalesce(last_end <= first_end, first_end IS NOT NULL) AS is_known
FROM seen
WHERE list_total IS NOT NULL OR tried >= 64 AND (is_known OR new_pages = 0)
ORDER BY tried
