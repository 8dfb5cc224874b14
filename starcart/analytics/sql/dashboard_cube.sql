-- uses: sales_lines, dim_products, dim_customers
SELECT grouping(ano_mes, categoria, faixa_etaria)::INT AS level, ano_mes, categoria, faixa_etaria,
       coalesce(sum(gross_cents), 0) / 100 AS valor_bruto,
       coalesce(sum(cents), 0) / 100 AS faturamento,
       coalesce(sum(quantidade), 0)::BIGINT AS unidades,
       count(DISTINCT pedido_id) AS pedidos, count(DISTINCT cliente_id) AS clientes,
       faturamento / pedidos AS ticket_medio
FROM sales_lines
LEFT JOIN dim_products USING (produto_id)
LEFT JOIN dim_customers USING (cliente_id)
GROUP BY CUBE (ano_mes, categoria, faixa_etaria)
HAVING count(*) > 0
