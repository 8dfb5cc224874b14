-- uses: sales_lines, dim_products
WITH ranked AS (
    SELECT month_start, ano_mes, categoria, produto_id, titulo,
           coalesce(sum(cents), 0) / 100 AS faturamento,
           rank() OVER (PARTITION BY ano_mes, categoria ORDER BY faturamento DESC) AS posicao
    FROM sales_lines JOIN dim_products USING (produto_id) WHERE ano_mes IS NOT NULL
    GROUP BY month_start, ano_mes, categoria, produto_id, titulo
)
SELECT r.* EXCLUDE (month_start), earlier.posicao AS previous_posicao
FROM ranked r LEFT JOIN ranked earlier
  ON earlier.produto_id = r.produto_id AND earlier.month_start = r.month_start - INTERVAL 1 MONTH
WHERE r.posicao <= 3
