-- uses: sales_lines
SELECT pedido_id, cliente_id, sum(cents) / 100 AS valor_pedido
FROM sales_lines ANTI JOIN raw_users ON id = cliente_id
GROUP BY ALL
