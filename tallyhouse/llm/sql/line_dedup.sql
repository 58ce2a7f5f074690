WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS number FROM split),
keyed AS (SELECT *, regexp_replace({{llm/ascii_lower}}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
repeated AS (SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10),
judged AS (SELECT *, key IN (FROM repeated) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
