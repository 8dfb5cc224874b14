-- Each text without the lines that ten or more sources have, counted exactly.
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM numbered
), boilerplate AS (
    SELECT content, true AS is_removed
    FROM trimmed
    WHERE content <> ''
    GROUP BY content
    HAVING count(DISTINCT source) >= 10
), rebuilt AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_removed IS NULL), '') AS text,
        count(*) AS n_lines,
        count(is_removed) AS n_removed
    FROM trimmed LEFT JOIN boilerplate USING (content)
    GROUP BY doc_id
)
SELECT
    doc_id,
    rebuilt.text,
    coalesce(n_lines, 0)::INTEGER AS n_lines,
    coalesce(n_removed, 0)::INTEGER AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
