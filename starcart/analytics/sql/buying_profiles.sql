-- uses: sales_orders
SELECT cliente_id, (max(max(data_pedido)) OVER () - max(data_pedido))::INT AS recency_days,
       count(*) AS pedidos, sum(cents) / 100 AS faturamento
FROM sales_orders WHERE cliente_id IS NOT NULL AND data_pedido IS NOT NULL
GROUP BY cliente_id
