-- The announced URLs without a successful fetch.
-- uses: discover_season_urls, discover_stat_periods, discover_injury_links
-- uses: discover_payroll_links, salary_pagination, fetch_attempts
WITH announced AS (
    SELECT site, target_url FROM discover_season_urls
    UNION SELECT 'stats', target_url FROM discover_stat_periods
    UNION SELECT 'injuries', target_url FROM discover_injury_links
    UNION SELECT 'payroll', target_url FROM discover_payroll_links
    UNION SELECT 'salaries', target_url FROM salary_pagination
)
SELECT announced.site, target_url, count(page_id) AS attempts, max(fetched_at) AS last_attempt_at
FROM announced LEFT JOIN fetch_attempts AS tried ON tried.site = announced.site AND url = target_url
GROUP BY ALL
HAVING count(html) = 0
