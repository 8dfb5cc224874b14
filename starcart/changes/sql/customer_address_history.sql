-- uses: customer_records
WITH instants AS (
    SELECT DISTINCT ON (cliente_id, changedAt) *, [cidade, estado, pais] AS place
    FROM customer_records ORDER BY update_id DESC
),
moves AS (
    SELECT * FROM instants
    WINDOW history AS (PARTITION BY cliente_id ORDER BY changedAt NULLS FIRST)
    QUALIFY place IS DISTINCT FROM lag(place) OVER history
)
SELECT cliente_id, (row_number() OVER w)::INT AS version_no, cidade, estado, pais,
       changedAt AS valid_from, lead(changedAt) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM moves WINDOW w AS (PARTITION BY cliente_id ORDER BY changedAt NULLS FIRST)
