-- The awards with their names carried down within each season.
SELECT
    (page_id << 22) + row_idx AS award_sk, page_id, row_idx,
    regexp_extract(recipient, '^[^,]*') AS player,
    last_value(award IGNORE NULLS) OVER (PARTITION BY season ORDER BY page_id, row_idx) AS award,
    stats,
    CASE
        WHEN regexp_full_match(season, '\d{4}') THEN printf('%04d_%s', season::INT - 1, season[3:])
    END AS season
FROM awards
