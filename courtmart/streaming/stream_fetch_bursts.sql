-- Each URL's fetches, cut wherever more than a minute passes.
-- uses: fetch_attempts
WITH paused AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
        PARTITION BY site, url ORDER BY fetched_at
    ) > 60000000 AS opens
    FROM fetch_attempts
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site, url ORDER BY fetched_at) AS burst
    FROM paused
)
SELECT
    site, url, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
    count(*) AS attempts, count(*) - count(html) AS failures
FROM numbered
GROUP BY site, url, burst
