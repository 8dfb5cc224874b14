-- Each record of an accepted file as the list of its fields; an empty field is null.
-- uses: archived_files
WITH files AS (
    SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')[2:] AS records
    FROM archived_files WHERE accepted
),
lines AS (
    SELECT table_name, [file_id, generate_subscripts(records, 1)] AS origin, unnest(records) AS line
    FROM files
)
SELECT table_name, origin, [
    nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
] AS f
FROM lines WHERE regexp_matches(line, '[^\x00- ]')
