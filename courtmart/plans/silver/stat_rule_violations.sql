-- Per season and rule, the stat lines that can be checked and those that fail.
-- uses: stats_typed
WITH checks AS (
    SELECT
        season,
        fgm <= fga AS "field goals made within attempts",
        tpm <= tpa AS "threes made within attempts",
        ftm <= fta AS "free throws made within attempts",
        tpm <= fgm AS "threes within field goals",
        abs(pts - (2 * fgm + tpm + ftm)) <= 0.25 AS "points add up",
        dd2 <= gp AS "double-doubles within games",
        td3 <= dd2 AS "triple-doubles within double-doubles"
    FROM stats_typed
)
SELECT season, rule, count(holds) AS checked_lines, count(*) FILTER (NOT holds) AS violations
FROM checks UNPIVOT INCLUDE NULLS (holds FOR rule IN (COLUMNS(* EXCLUDE (season))))
GROUP BY ALL
