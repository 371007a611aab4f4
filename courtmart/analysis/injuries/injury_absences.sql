-- Each player's runs of consecutive days out.
-- uses: injury_days
WITH numbered AS (
    SELECT
        *,
        calendar_day - (dense_rank() OVER (PARTITION BY player ORDER BY calendar_day))::INT AS run
    FROM injury_days
)
SELECT
    player, min(calendar_day) AS out_from, max(calendar_day) + 1 AS back_on,
    count(DISTINCT calendar_day)::INT AS days_out,
    count(DISTINCT injury_sk) AS report_count,
    list_sort(list(DISTINCT injury)) AS injury_types
FROM numbered
GROUP BY player, run
