SELECT DISTINCT * EXCLUDE (fetch_id) FROM ({{salary/accepted_elements}})
