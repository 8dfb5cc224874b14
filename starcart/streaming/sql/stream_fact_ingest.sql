-- uses: feed_lines, dim_products, dim_customers
SELECT event_id, line_no, pedido_id, orderedAt::DATE AS data_pedido, cliente_id, produto_id,
       quantidade, preco_unit, desconto_pct, valor_bruto, valor_desconto, valor_liquido,
       categoria, faixa_etaria
FROM feed_lines
LEFT JOIN dim_products USING (produto_id)
LEFT JOIN dim_customers USING (cliente_id)
WHERE action = 'create'
