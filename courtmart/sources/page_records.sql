-- The numbered records of the accepted pages of every crawl, and whether each is loaded.
-- uses: page_cells, page_headers
WITH data_cells AS (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY page_id ORDER BY row_place) - 1 AS row_no,
        count(DISTINCT row_place) OVER (PARTITION BY page_id) // 2 AS half
    FROM page_cells
    WHERE cell_tag = 'td' AND CASE site
        WHEN 'awards' THEN cell_idx >= 4
        WHEN 'stats' THEN list_has_all(row_classes, ['Table__TR', 'Table__TR--sm'])
        WHEN 'payroll' THEN section = 'tbody'
        ELSE true
    END
), records AS (
    SELECT
        page_id,
        CASE site
            WHEN 'awards' THEN (cell_idx - 4) // 3
            WHEN 'salaries' THEN cell_idx // 4
            WHEN 'stats' THEN if(row_no < half, row_no, row_no - half)
            ELSE row_no
        END::INT AS row_idx,
        coalesce(list(CASE site
            WHEN 'injuries' THEN coalesce(span, cell_text)
            WHEN 'stats' THEN coalesce(link || ' ' || span, cell_text)
            WHEN 'payroll' THEN trimmed
            ELSE cell_text
        END ORDER BY cell) FILTER (site <> 'payroll' OR trimmed <> ''), []) AS cells
    FROM data_cells
    WHERE site <> 'stats' OR row_no < 2 * half
    GROUP BY ALL
)
SELECT
    page_id, site, crawl_date, url, menu_text, row_idx, cells,
    len(cells) = len(header) AS fits,
    fits
        AND NOT (site = 'salaries' AND cells[2] = 'NAME')
        AND NOT (site = 'injuries' AND cells[1] = 'PLAYER') AS loaded
FROM records JOIN page_headers USING (page_id)
WHERE accepted
