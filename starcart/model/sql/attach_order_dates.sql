-- uses: sales_lines
SELECT pedido_id, cliente_id, produto_id, quantidade, preco_unit, desconto_pct, data_pedido
FROM sales_lines
