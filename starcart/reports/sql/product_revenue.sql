-- uses: sales_lines, dim_products
SELECT produto_id, titulo, categoria, sum(cents) / 100 AS faturamento,
       sum(quantidade)::BIGINT AS unidades
FROM sales_lines JOIN dim_products USING (produto_id)
GROUP BY ALL
