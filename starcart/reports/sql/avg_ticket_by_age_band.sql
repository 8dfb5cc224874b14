-- uses: sales_lines, dim_customers
SELECT faixa_etaria, count(DISTINCT pedido_id) AS pedidos,
       sign(sum(cents)) * ((2 * abs(sum(cents)) + pedidos) // (2 * pedidos)) / 100 AS ticket_medio
FROM sales_lines JOIN dim_customers USING (cliente_id)
GROUP BY faixa_etaria
