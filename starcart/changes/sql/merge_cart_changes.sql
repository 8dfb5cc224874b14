-- uses: fact_sales, feed_lines
SELECT * FROM fact_sales WHERE pedido_id NOT IN (SELECT id FROM cart_feed)
UNION ALL
SELECT pedido_id, orderedAt::DATE, cliente_id, produto_id, quantidade, preco_unit, desconto_pct,
       valor_bruto, valor_desconto, valor_liquido
FROM feed_lines
WHERE action <> 'cancel' AND event_id IN (SELECT max(event_id) FROM cart_feed GROUP BY id)
