-- Each page of the five sites with its header and whether its load accepts that.
-- uses: page_cells, fetched_pages
WITH headings AS (
    SELECT
        page_id, cell,
        if(site = 'payroll', coalesce(nullif(trimmed, ''), 'Rank'), cell_text) AS heading
    FROM page_cells
    WHERE CASE site
        WHEN 'awards' THEN cell_tag = 'td' AND cell_idx BETWEEN 1 AND 3
        WHEN 'salaries' THEN cell_tag = 'td' AND has_width
        WHEN 'payroll' THEN cell_tag = 'td' AND section = 'thead'
        ELSE cell_tag = 'th'
    END
    QUALIFY site <> 'salaries' OR cell = min(cell) OVER (PARTITION BY page_id, cell_text)
), headers AS (
    SELECT
        page_id, site, crawl_date, url, menu_text,
        coalesce(list(heading ORDER BY cell) FILTER (cell IS NOT NULL), []) AS header
    FROM fetched_pages LEFT JOIN headings USING (page_id)
    WHERE html IS NOT NULL AND site IN ('awards', 'salaries', 'injuries', 'stats', 'payroll')
    GROUP BY ALL
)
SELECT *, CASE site
    WHEN 'awards' THEN header = ['AWARD', 'RECIPIENT', 'STATS']
    WHEN 'salaries' THEN header = ['RK', 'NAME', 'TEAM', 'SALARY']
    WHEN 'injuries' THEN header = ['PLAYER', 'TEAM', 'INJURED ON', 'RETURNED', 'DAYS MISSED']
    WHEN 'stats' THEN header = string_split(
        'RK Name POS GP MIN PTS FGM FGA FG% 3PM 3PA 3P% FTM FTA FT% REB AST STL BLK TO DD2 TD3',
        ' '
    )
    ELSE len(header) >= 4
END AS accepted
FROM headers
