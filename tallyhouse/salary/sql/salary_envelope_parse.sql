SELECT fetch_id,
       CASE WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN document IS NULL THEN 'malformed'
            WHEN records IS NULL THEN 'no_records'
            ELSE 'ok' END AS outcome,
       document ->> 'help' AS help, total, len(records)::INT AS record_count
FROM ({{salary/fetches}})
