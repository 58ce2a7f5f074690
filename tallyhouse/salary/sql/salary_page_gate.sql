WITH raw AS (
    SELECT * EXCLUDE (record_id), regexp_full_match(coalesce(trim(element ->> '_id', ' '), ''), '[0-9]{0,9}') AS id_is_valid
    FROM ({{salary/elements}})
), pages AS (
    SELECT fetch_id, bool_and(coalesce(json_type(element) = 'OBJECT', false)) AS has_records,
           list_has_all(flatten(list(json_keys(element))), ['Salary', 'Benefits', 'Year']) AS has_fields,
           list(record_position) FILTER (NOT (is_valid AND id_is_valid)) AS bad_numbers,
           list(record_position) FILTER (NOT fits) AS misfits, count(*) AS record_count
    FROM ({{salary/typed}}) GROUP BY fetch_id
), judged AS (
    SELECT *, CASE WHEN document IS NULL THEN 'bad_json' WHEN has_records IS NOT TRUE THEN 'no_records'
                   WHEN NOT has_fields THEN 'missing_field' WHEN bad_numbers IS NOT NULL THEN 'bad_number'
                   WHEN misfits IS NOT NULL THEN 'does_not_fit' ELSE 'accepted' END AS outcome,
           CASE WHEN has_records AND has_fields THEN coalesce(bad_numbers, misfits) END AS bad_positions
    FROM ({{salary/fetches}}) LEFT JOIN pages USING (fetch_id)
)
SELECT fetch_id, outcome, len(bad_positions)::INT AS bad_records, list_min(bad_positions) AS first_bad_position,
       CASE WHEN outcome = 'accepted' AND row_number() OVER latest_first = 1 THEN record_count ELSE 0 END AS stored_rows
FROM judged
WINDOW latest_first AS (PARTITION BY resource_id, page_offset, outcome ORDER BY fetched_at DESC, fetch_id DESC)
