-- The cells of the rows that the including query supplies as "source", plus one null per column.
UNPIVOT (SELECT {'kind': typeof(COLUMNS(* EXCLUDE (padding))), 'text': COLUMNS(* EXCLUDE (padding))::VARCHAR}
         FROM (FROM source UNION ALL BY NAME SELECT 0 AS padding))
ON COLUMNS(*) INTO NAME name VALUE cell
