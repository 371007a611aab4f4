-- The raw salary rows whose season is a range of years, with player, label and amount.
SELECT
    page_id, row_idx, player_pos, team,
    split_part(player_pos, ',', 1) AS player,
    season[:5] || season[8:] AS season,
    season[6:]::INT = season[:4]::INT + 1 AS consecutive,
    salary AS salary_text,
    try_cast(
        regexp_extract(translate(salary, '$,', ''), '^ *(-?\d{1,10}(\.\d{1,6})?) *$', 1)
        AS DECIMAL(10, 0)
    ) AS salary
FROM salaries
WHERE regexp_full_match(season, '\d{4}_\d{4}')
