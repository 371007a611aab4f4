-- The season calendar's next edition.
-- uses: csv_fields
SELECT
    fields['season'] AS season,
    fields['season_start'] AS season_start,
    fields['season_end'] AS season_end,
    fields['playoff_start_date'] AS playoff_start_date,
    fields['finals_start_date'] AS finals_start_date,
    fields['finals_end_date'] AS finals_end_date,
    fields['season_type'] AS season_type,
    fields['season_length_days'] AS season_length_days,
    fields['champion'] AS champion,
    fields['runner_up'] AS runner_up
FROM csv_fields
WHERE file_name = 'seasons.csv'
