-- uses: sales_lines, dim_products, dim_customers
SELECT faixa_etaria,
       coalesce(sum(cents) FILTER (preco < 10), 0) / 100 AS under_10,
       coalesce(sum(cents) FILTER (preco >= 10 AND preco < 50), 0) / 100 AS from_10,
       coalesce(sum(cents) FILTER (preco >= 50 AND preco < 200), 0) / 100 AS from_50,
       coalesce(sum(cents) FILTER (preco >= 200 AND preco < 1000), 0) / 100 AS from_200,
       coalesce(sum(cents) FILTER (preco >= 1000), 0) / 100 AS from_1000,
       coalesce(sum(cents) FILTER (preco IS NULL), 0) / 100 AS unknown_price,
       coalesce(sum(cents), 0) / 100 AS faturamento
FROM sales_lines JOIN dim_products USING (produto_id) JOIN dim_customers USING (cliente_id)
GROUP BY ALL
