-- The rows of both salary sites, typed.
-- uses: bronze_salaries_load, bronze_payroll_load
WITH both_sites AS (
    SELECT 'salaries' AS site, split_part(player_pos, ',', 1) AS player, * FROM bronze_salaries_load
    UNION ALL BY NAME
    SELECT 'payroll' AS site, * FROM bronze_payroll_load
)
SELECT
    site, page_id, row_idx, player, team,
    regexp_replace(season, '^(\d{4}_)\d\d(\d\d)$', '\1\2') AS season,
    try_cast(
        regexp_extract(translate(COLUMNS('salary$'), '$,', ''), '^ *(-?\d{1,10}(\.\d{1,6})?) *$', 1)
        AS DECIMAL(10, 0)
    )
FROM both_sites
