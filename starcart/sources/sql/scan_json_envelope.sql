-- uses: landed_records
WITH fields AS (
    SELECT *, CASE endpoint WHEN 'products' THEN item ->> 'price' WHEN 'users' THEN item ->> 'age'
                            ELSE (item -> 'total')::VARCHAR END AS text
    FROM landed_records
)
SELECT response_id, record_no, endpoint, page_id,
       TRY_CAST((item -> 'id')::VARCHAR AS BIGINT) AS record_id,
       CASE endpoint WHEN 'products' THEN item ->> 'title'
                     WHEN 'users' THEN item ->> '$.company.name' END AS label,
       CASE WHEN regexp_full_match(text, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                 AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS amount
FROM fields
