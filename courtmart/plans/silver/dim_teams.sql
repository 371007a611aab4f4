-- The teams numbered in name order.
SELECT (row_number() OVER (ORDER BY team_name))::INT AS team_sk, abbreviation, team_name FROM teams
