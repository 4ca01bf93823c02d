WITH kinds (file_name, table_name, width) AS (
    VALUES
        ('country_flags.csv', 'raw_flags', 3),
        ('teams.csv', 'raw_teams', 4),
        ('leagues.csv', 'raw_leagues', 4),
        ('team_aliases.csv', 'raw_team_aliases', 3)
),
records AS (
    SELECT
        table_name, file_id, width,
        unnest(regexp_extract_all(ltrim(content, chr(65279)), '("[^"]*"|[^"\r\n])+')[2:]) AS line
    FROM csv_files JOIN kinds USING (file_name)
),
cut AS (
    SELECT *, [
        nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS fields
    FROM records
)
SELECT
    table_name, file_id, fields[1]::BIGINT AS record_id,
    fields[2] AS field_2, fields[3] AS field_3, fields[4] AS field_4
FROM cut
WHERE len(fields) = width AND fields[1] SIMILAR TO '-?[0-9]{1,18}'
