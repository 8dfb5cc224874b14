-- uses: sales_lines
SELECT coalesce(sum(cents), 0) / 100 AS faturamento,
       min(data_pedido) AS first_date, max(data_pedido) AS last_date
FROM sales_lines
