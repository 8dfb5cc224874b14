-- uses: sales_lines
SELECT data_pedido IS NOT NULL AS dated, p.id IS NOT NULL AS known_product,
       u.id IS NOT NULL AS known_customer, (quantidade <= 0 OR preco_unit < 0) IS NOT TRUE AS valid,
       count(*) AS line_count, count(*) - count(cents) AS unpriced_lines,
       count(DISTINCT pedido_id) AS pedidos, coalesce(sum(cents), 0) / 100 AS faturamento
FROM sales_lines
LEFT JOIN raw_products p ON p.id = produto_id
LEFT JOIN raw_users u ON u.id = cliente_id
GROUP BY ALL
