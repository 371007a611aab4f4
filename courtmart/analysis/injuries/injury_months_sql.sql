-- Reports per type and month, from 2000 to 2025.
-- uses: dim_injuries
SELECT
    injury, date_trunc('month', injured_on)::DATE AS month_start,
    count(*) AS cases, count(*) - count(returned) AS open_cases, max(returned) AS latest_return
FROM dim_injuries
WHERE year(injured_on) BETWEEN 2000 AND 2025
GROUP BY ALL
