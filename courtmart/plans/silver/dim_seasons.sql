-- The seasons numbered in order, with typed dates.
WITH typed AS (
    SELECT
        season,
        try_strptime(
            regexp_extract(COLUMNS('_(start|end|date)$'), '^\d\d-\d\d-\d{4}$'), '%d-%m-%Y'
        )::DATE,
        season_type,
        try_cast(regexp_extract(season_length_days, '^ *(-?\d{1,9}) *$', 1) AS INT)
            AS season_length_days,
        champion, runner_up
    FROM seasons
)
SELECT (row_number() OVER (ORDER BY season))::INT AS season_sk, * FROM typed
