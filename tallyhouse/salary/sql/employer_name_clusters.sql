WITH RECURSIVE texts AS (
    SELECT employer, count(DISTINCT record_id) AS record_count,
           lower(regexp_replace(trim(employer, ' '), ' +', ' ', 'g')) AS name
    FROM salary_records
    WHERE trim(employer, ' ') <> ''
    GROUP BY employer
), names AS (
    SELECT name, sum(record_count) AS records FROM texts GROUP BY ALL
), deletions AS (
    -- DuckDB's levenshtein counts bytes, so slips are found by deleting each code point in turn.
    SELECT name, place, left(name, place - 1) || substr(name, place + 1) AS rest
    FROM (SELECT name, unnest(generate_series(1, len(name))) AS place FROM names)
), links AS (
    SELECT a.name, b.name AS neighbour FROM deletions a JOIN deletions b USING (place, rest)
    UNION SELECT name, rest FROM deletions WHERE rest IN (SELECT name FROM names)
    UNION SELECT rest, name FROM deletions WHERE rest IN (SELECT name FROM names)
), reachable AS (
    SELECT name AS origin, name FROM names
    UNION
    SELECT origin, neighbour FROM reachable JOIN links USING (name)
), clusters AS (
    SELECT origin, first(name ORDER BY records DESC, name) AS standard_name, count(*) AS cluster_names,
           sum(records)::BIGINT AS cluster_records
    FROM reachable JOIN names USING (name)
    GROUP BY ALL
)
SELECT employer, record_count, standard_name, cluster_names, cluster_records FROM texts JOIN clusters ON origin = name
