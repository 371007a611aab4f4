-- One row per injury and day that it covers.
-- uses: dim_injuries
SELECT *, injured_on + unnest(range(returned - injured_on))::INT AS calendar_day
FROM dim_injuries
WHERE returned > injured_on
