-- uses: sales_lines
SELECT pedido_id, cliente_id, line_no, produto_id, quantidade, preco_unit,
       (quantidade <= 0) IS TRUE AS bad_quantity, (preco_unit < 0) IS TRUE AS bad_price
FROM sales_lines WHERE quantidade <= 0 OR preco_unit < 0
