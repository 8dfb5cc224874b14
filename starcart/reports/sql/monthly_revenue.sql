-- uses: sales_lines
SELECT ano_mes, sum(cents) / 100 AS faturamento
FROM sales_lines WHERE ano_mes IS NOT NULL GROUP BY ALL
