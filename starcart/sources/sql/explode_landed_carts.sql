-- uses: landed_records
WITH carts AS (
    SELECT *, json_extract(item, '$.products[*]') AS entries
    FROM landed_records WHERE endpoint = 'carts'
),
lines AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS line_no FROM carts
)
SELECT response_id, record_no, line_no,
       TRY_CAST((item -> 'id')::VARCHAR AS BIGINT) AS pedido_id,
       TRY_CAST((item -> 'userId')::VARCHAR AS BIGINT) AS cliente_id,
       TRY_CAST((entry -> 'id')::VARCHAR AS BIGINT) AS produto_id,
       TRY_CAST((entry -> 'quantity')::VARCHAR AS BIGINT) AS quantidade,
       TRY_CAST((entry -> 'price')::VARCHAR AS DOUBLE) AS preco_unit,
       TRY_CAST((entry -> 'discountPercentage')::VARCHAR AS DOUBLE) AS desconto_pct
FROM lines
