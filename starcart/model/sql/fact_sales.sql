-- uses: sales_lines
SELECT pedido_id, data_pedido, cliente_id, produto_id, quantidade, preco_unit, desconto_pct,
       valor_bruto, valor_desconto, valor_liquido
FROM sales_lines
