-- The team list's next edition.
-- uses: csv_fields
SELECT fields['Abbreviation'] AS abbreviation, fields['Name'] AS team_name
FROM csv_fields
WHERE file_name = 'teams.csv'
