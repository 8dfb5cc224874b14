-- uses: sales_orders, order_draws
SELECT pedido_id, cliente_id, data_pedido, line_count, cents / 100 AS valor_pedido
FROM sales_orders JOIN order_draws USING (pedido_id)
WHERE purpose = 'sample' AND draw < 0.1
