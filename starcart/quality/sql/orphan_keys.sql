-- uses: sales_lines
WITH uses AS (
    SELECT 'customer' AS dimension, cliente_id AS missing_id, pedido_id
    FROM sales_lines ANTI JOIN raw_users ON id = cliente_id
    UNION ALL
    SELECT 'product', produto_id, pedido_id
    FROM sales_lines ANTI JOIN raw_products ON id = produto_id
)
SELECT dimension, missing_id, count(*) AS line_count, count(DISTINCT pedido_id) AS pedidos
FROM uses WHERE missing_id IS NOT NULL GROUP BY ALL
