SELECT fetch_id, outcome, help, records[1] ->> '_id' AS first_id, records[-1] ->> '_id' AS last_id
FROM ({{salary/fetches}}) JOIN ({{salary/salary_envelope_parse}}) USING (fetch_id)
