-- The days of each injury that fall in each season.
-- uses: injury_days, dim_seasons
SELECT
    page_id, row_idx, season, player, injury,
    count(*)::INT AS days_in_season,
    injured_on < season_start AND returned > season_end AS spans_season
FROM injury_days JOIN dim_seasons ON calendar_day BETWEEN season_start AND season_end
GROUP BY ALL
