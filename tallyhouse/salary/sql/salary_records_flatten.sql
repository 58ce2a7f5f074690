SELECT * EXCLUDE (resource_id, fetched_at, element) FROM ({{salary/elements}})
