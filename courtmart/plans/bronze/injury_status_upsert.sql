-- Every injury report of any crawl, as it was last seen.
-- uses: page_records
WITH sightings AS (
    SELECT *, cells[1] AS player, replace(menu_text, ' ', '_') AS injury, cells[3] AS injured_on
    FROM page_records
    WHERE site = 'injuries' AND loaded
)
SELECT
    player, injury, injured_on, cells[2] AS team, cells[4] AS returned, cells[5] AS days_missed,
    min(crawl_date) OVER report AS first_seen, crawl_date AS last_seen
FROM sightings
WINDOW report AS (PARTITION BY player, injury, injured_on)
QUALIFY row_number() OVER (report ORDER BY crawl_date DESC, page_id DESC, row_idx DESC) = 1
