-- Each batch's size and what it did to its partition.
-- uses: page_headers, page_records
WITH counted AS (
    SELECT site, crawl_date, menu_text, 0 AS pages, 0 AS records
    FROM page_fetches
    WHERE site IN ('awards', 'salaries', 'injuries', 'stats', 'payroll')
    UNION ALL
    SELECT site, crawl_date, menu_text, 1, 0 FROM page_headers
    UNION ALL
    SELECT site, crawl_date, menu_text, 0, 1 FROM page_records WHERE loaded
), batches AS (
    SELECT
        site, crawl_date, menu_text, sum(pages)::BIGINT AS page_count,
        sum(records)::BIGINT AS row_count
    FROM counted
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN row_count = 0 THEN 'skipped'
        WHEN sum(row_count) OVER (entry ORDER BY crawl_date) > row_count THEN 'replaced'
        ELSE 'created'
    END AS outcome,
    row_count > 0 AND sum(row_count) OVER (entry ORDER BY crawl_date DESC) = row_count AS is_current
FROM batches
WINDOW entry AS (PARTITION BY site, menu_text)
