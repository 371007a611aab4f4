-- Each distinct fetch with its html, which is null if the fetch failed.
WITH parsed AS (
    SELECT DISTINCT * EXCLUDE (envelope), if(json_valid(envelope), envelope, NULL) AS envelope
    FROM page_fetches
)
SELECT
    * EXCLUDE (envelope),
    CASE
        WHEN (envelope ->> '$.status') IS DISTINCT FROM 'error'
            AND json_type(envelope, '$.solution.response') = 'VARCHAR'
        THEN envelope ->> '$.solution.response'
    END AS html
FROM parsed
