-- uses: order_draws
SELECT pedido_id, DATE '2024-12-20' + floor(547 * sqrt(draw))::INT AS data_pedido
FROM order_draws
WHERE purpose = 'date' AND pedido_id IN (SELECT id FROM raw_carts WHERE len(products) > 0)
