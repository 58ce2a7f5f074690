WITH responses AS (
    SELECT *, coalesce(http_status = 200 AND records IS NOT NULL, false) AS succeeded,
           (row_number() OVER (PARTITION BY resource_id, page_offset, page_limit
                               ORDER BY fetched_at, fetch_id))::INT AS attempt
    FROM ({{salary/fetches}})
    QUALIFY attempt <= 3
)
SELECT resource_id, page_offset, page_limit, coalesce(min(attempt) FILTER (succeeded), max(attempt)) AS attempts,
       min_by(fetch_id, attempt) FILTER (succeeded) AS fetch_id,
       min_by(len(records)::INT, attempt) FILTER (succeeded) AS record_count,
       min_by(len(body)::INT, attempt) FILTER (succeeded) AS body_chars
FROM responses
GROUP BY ALL
