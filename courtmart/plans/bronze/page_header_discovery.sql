-- The distinct headers of each site.
-- uses: page_headers
SELECT
    site, header AS header_cells,
    count(*) AS page_count, min(crawl_date) AS first_crawl, max(crawl_date) AS last_crawl
FROM page_headers
GROUP BY ALL
