-- The fetches that land when every list is paged from offset 0 to its end.
SELECT landed.* FROM ({{salary/list_pages}}) AS landed JOIN ({{salary/list_extents}}) USING (resource_id)
WHERE page_offset < list_total OR page_no < tried
