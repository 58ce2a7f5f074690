SELECT resource_id, page_offset, page_limit, body FROM ({{salary/landed_lists}})
UNION ALL
SELECT resource_id, NULL, NULL, NULL FROM ({{salary/list_extents}}) WHERE NOT is_known
