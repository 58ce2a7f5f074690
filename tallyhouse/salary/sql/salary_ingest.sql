SELECT * EXCLUDE (fetch_id)
FROM ({{salary/accepted_elements}})
WHERE fetch_id IN (SELECT last(fetch_id ORDER BY fetched_at, fetch_id)
                   FROM ({{salary/fetches}})
                   WHERE records IS NOT NULL
                   GROUP BY resource_id, page_offset)
