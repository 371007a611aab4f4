-- The URLs that last gave rows in an older crawl than the current one of their menu entry.
-- uses: page_records
SELECT
    site, menu_text, url, crawl_date AS last_loaded, count(*)::INT AS rows_lost,
    max(crawl_date) OVER (PARTITION BY site, menu_text) AS current_crawl
FROM page_records
WHERE loaded
GROUP BY site, menu_text, url, crawl_date
QUALIFY crawl_date = max(crawl_date) OVER (PARTITION BY site, menu_text, url)
    AND crawl_date < current_crawl
