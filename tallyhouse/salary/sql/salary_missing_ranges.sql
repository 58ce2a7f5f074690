WITH expected AS (
    SELECT resource_id, unnest(generate_series(1, max(total))) AS record_id
    FROM ({{salary/fetches}})
    WHERE records IS NOT NULL
    GROUP BY resource_id
), missing AS (
    SELECT *, record_id - row_number() OVER (PARTITION BY resource_id ORDER BY record_id) AS island
    FROM expected ANTI JOIN ({{salary/elements}}) USING (resource_id, record_id)
)
SELECT resource_id, min(record_id) AS first_missing, max(record_id) AS last_missing, count(*) AS missing_count
FROM missing
GROUP BY resource_id, island
