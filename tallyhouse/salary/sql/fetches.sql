SELECT *, CASE WHEN json_type(document, '$.result.records') = 'ARRAY'
               THEN json_extract(document, '$.result.records[*]') END AS records,
       CASE WHEN json_type(document, '$.result.total') LIKE '%BIGINT'
            THEN try_cast(document ->> '$.result.total' AS BIGINT) END AS total
FROM (SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS document
      FROM salary_pages)
