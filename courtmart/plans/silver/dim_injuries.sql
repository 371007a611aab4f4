-- The injuries with typed dates and day counts.
SELECT
    (page_id << 22) + row_idx AS injury_sk, page_id, row_idx, player, team,
    try_strptime(regexp_extract(
        COLUMNS('^(injured_on|returned)$'),
        '(?i)^\d\d? (january|february|march|april|may|june|july|'
            || 'august|september|october|november|december) \d{4}$'
    ), '%d %B %Y')::DATE,
    try_cast(regexp_extract(days_missed, '^ *(-?\d{1,9}) *$', 1) AS INT) AS days_missed,
    injury
FROM injuries
