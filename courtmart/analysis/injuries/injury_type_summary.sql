-- Cases, durations and recurrences per injury type.
-- uses: dim_injuries
WITH distinct_cases AS (
    SELECT player, injury, injured_on, max(days_missed) AS days
    FROM dim_injuries
    WHERE injured_on IS NOT NULL
    GROUP BY ALL
), flagged AS (
    SELECT *, EXISTS (
        FROM distinct_cases AS earlier
        WHERE earlier.player = later.player AND earlier.injury = later.injury
            AND later.injured_on - earlier.injured_on BETWEEN 1 AND 365
    ) AS recurs
    FROM distinct_cases AS later
)
SELECT
    injury, count(*) AS cases, count(DISTINCT player) AS player_count,
    avg(days) AS mean_days, median(days::DOUBLE) AS median_days,
    count(*) FILTER (recurs) AS recurrences
FROM flagged
GROUP BY ALL
