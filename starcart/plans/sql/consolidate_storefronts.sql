-- uses: sales_lines, landed_sales, landed_records, scan_json_envelope, dim_customers
-- uses: archived_records, scan_fact_csv
WITH lines AS (
    SELECT 'main' AS shop, pedido_id, cliente_id, produto_id, round(valor_liquido * 100) AS cents
    FROM sales_lines
    UNION ALL
    SELECT 'landed', pedido_id, cliente_id, produto_id, cents FROM landed_sales
    UNION ALL
    SELECT 'archive', pedido_id, cliente_id, produto_id, round_even(valor_liquido * 100, 0)
    FROM scan_fact_csv
),
listings AS (
    SELECT 'main' AS shop, id AS produto_id, category AS categoria, [0] AS origin FROM raw_products
    UNION ALL
    SELECT 'landed', TRY_CAST((item -> 'id')::VARCHAR AS BIGINT), item ->> 'category',
           [response_id, record_no]
    FROM landed_records WHERE endpoint = 'products'
    UNION ALL
    SELECT 'archive', TRY_CAST(f[1] AS BIGINT), f[3], origin
    FROM archived_records WHERE table_name = 'dim_produtos'
),
accounts AS (
    SELECT 'main' AS shop, cliente_id, faixa_etaria, [0] AS origin FROM dim_customers
    UNION ALL
    SELECT 'landed', record_id,
           CASE WHEN amount IS NULL THEN 'Desconhecida' WHEN amount < 25 THEN '18-24'
                WHEN amount < 35 THEN '25-34' WHEN amount < 45 THEN '35-44'
                WHEN amount < 55 THEN '45-54' ELSE '55+' END,
           [response_id, record_no]
    FROM scan_json_envelope WHERE endpoint = 'users'
    UNION ALL
    SELECT 'archive', TRY_CAST(f[1] AS BIGINT), f[4], origin
    FROM archived_records WHERE table_name = 'dim_clientes'
),
catalog AS (SELECT DISTINCT ON (shop, produto_id) * FROM listings ORDER BY origin),
people AS (SELECT DISTINCT ON (shop, cliente_id) * FROM accounts ORDER BY origin)
SELECT shop, categoria, faixa_etaria, count(*) AS line_count, count(DISTINCT pedido_id) AS pedidos,
       coalesce(sum(cents), 0) / 100 AS faturamento
FROM lines LEFT JOIN catalog USING (shop, produto_id) LEFT JOIN people USING (shop, cliente_id)
GROUP BY ALL
