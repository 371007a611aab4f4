-- Rejected pages and records.
-- uses: page_headers, page_records
SELECT page_id, -1 AS row_idx, site, url, 'header' AS reason, header AS cells
FROM page_headers
WHERE NOT accepted
UNION ALL
SELECT page_id, row_idx, site, url, 'cell_count', cells FROM page_records WHERE NOT fits
