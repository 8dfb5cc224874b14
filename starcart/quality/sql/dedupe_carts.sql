-- uses: single_carts
SELECT pedido_id, userId AS cliente_id, copies, line_count, net / 100 AS valor_pedido,
       net * (copies - 1) / 100 AS overstated
FROM single_carts WHERE copies > 1
