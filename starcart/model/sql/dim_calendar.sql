-- uses: described_days, sales_lines
SELECT * FROM described_days
WHERE data BETWEEN (SELECT min(data_pedido) FROM sales_lines)
               AND (SELECT max(data_pedido) FROM sales_lines)
