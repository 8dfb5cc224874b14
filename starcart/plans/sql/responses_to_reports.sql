-- uses: landed_sales, landed_records
WITH catalog AS (
    SELECT TRY_CAST((item -> 'id')::VARCHAR AS BIGINT) AS produto_id,
           nullif(item ->> 'title', '') AS titulo, nullif(item ->> 'category', '') AS categoria
    FROM landed_records WHERE endpoint = 'products'
)
SELECT categoria, produto_id, titulo, sum(cents) / 100 AS faturamento,
       rank() OVER (PARTITION BY categoria ORDER BY sum(cents) DESC NULLS LAST) AS posicao
FROM landed_sales JOIN catalog USING (produto_id)
GROUP BY categoria, produto_id, titulo
