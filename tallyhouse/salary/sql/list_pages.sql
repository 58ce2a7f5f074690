-- The fetches that would land if asked for, numbered from offset 0 in steps of their list's usual limit.
WITH limits AS (
    SELECT DISTINCT ON (resource_id) resource_id, page_limit
    FROM (SELECT resource_id, page_limit, count(*) AS uses FROM salary_pages GROUP BY ALL) ORDER BY uses DESC, page_limit
)
SELECT *, CASE WHEN page_offset = 0 THEN 0
               WHEN page_offset % nullif(page_limit, 0) = 0 THEN page_offset // page_limit END AS page_no
FROM ({{salary/fetches}}) JOIN limits USING (resource_id, page_limit)
WHERE fetch_id IN (SELECT fetch_id FROM ({{salary/salary_page_fetch}})) AND page_no >= 0
