-- Each data line of the CSV files as a map from header name to value; no field spans lines.
WITH lines AS (
    SELECT file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT file_name, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM csv_files)
), cut AS (
    SELECT file_name, line_no, [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM lines
    WHERE trim(line) <> ''
)
SELECT file_name, map(header.fields, list_resize(data.fields, len(header.fields))) AS fields
FROM cut AS data JOIN cut AS header USING (file_name)
WHERE header.line_no = 1 AND data.line_no > 1
