-- Null, readable and unreadable cells per season and measure.
WITH cells AS (
    SELECT season, measure_name, text, CASE
        WHEN regexp_full_match(text, ' *-?\d{1,9}(\.\d{1,6})? *')
            AND NOT (measure_name IN ('gp', 'dd2', 'td3') AND contains(text, '.'))
        THEN text::DOUBLE
    END AS value
    FROM player_stats UNPIVOT INCLUDE NULLS (text FOR measure_name IN (
        gp, mins, pts, fgm, fga, fg_pct, tpm, tpa, tp_pct, ftm, fta, ft_pct, reb, ast, stl, blk,
        tov, dd2, td3
    ))
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY season, measure_name, text) AS alike FROM cells
)
SELECT
    season, measure_name,
    count(*) - count(text) AS null_count,
    count(value) AS readable_count,
    count(text) - count(value) AS unreadable_count,
    min(value) AS min_value,
    max(value) AS max_value,
    first(text ORDER BY alike DESC, text) FILTER (text IS NOT NULL AND value IS NULL)
        AS top_unreadable
FROM counted
GROUP BY ALL
