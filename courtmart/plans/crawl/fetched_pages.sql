-- One row per URL and crawl, with its earliest successful fetch.
-- uses: fetch_attempts
SELECT
    site, crawl_date, url,
    count(*) AS attempts,
    count(*) FILTER (html IS NULL) AS failures,
    first(page_id ORDER BY fetched_at, page_id) FILTER (html IS NOT NULL) AS page_id,
    first(menu_text ORDER BY fetched_at, page_id) FILTER (html IS NOT NULL) AS menu_text,
    first(html ORDER BY fetched_at, page_id) FILTER (html IS NOT NULL) AS html
FROM fetch_attempts
GROUP BY site, crawl_date, url
