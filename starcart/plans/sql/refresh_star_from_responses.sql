-- uses: landed_sales, scan_json_envelope
WITH catalog AS (
    SELECT record_id AS produto_id FROM scan_json_envelope WHERE endpoint = 'products'
),
people AS (SELECT record_id AS cliente_id FROM scan_json_envelope WHERE endpoint = 'users')
SELECT (SELECT count(*) FROM catalog) AS dim_produtos,
       (SELECT count(*) FROM people) AS dim_clientes,
       coalesce(max(data_pedido) - min(data_pedido) + 1, 0) AS dim_calendario,
       count(*) AS fato_vendas,
       (SELECT count(*) FROM landed_sales LEFT JOIN catalog USING (produto_id)
                                          LEFT JOIN people USING (cliente_id)) AS vendas_completo,
       count(*) FILTER (quantidade <= 0) AS bad_quantity,
       count(*) FILTER (preco_unit < 0) AS bad_price,
       (SELECT count(DISTINCT cliente_id) FROM landed_sales ANTI JOIN people USING (cliente_id))
           AS orphan_customers,
       (SELECT count(DISTINCT produto_id) FROM landed_sales ANTI JOIN catalog USING (produto_id))
           AS orphan_products,
       coalesce(sum(cents), 0) / 100 AS faturamento,
       min(data_pedido) AS first_date, max(data_pedido) AS last_date
FROM landed_sales
