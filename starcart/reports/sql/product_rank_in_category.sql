-- uses: product_revenue
SELECT categoria, produto_id, titulo, faturamento, rank() OVER best_first AS posicao
FROM product_revenue
WINDOW best_first AS (PARTITION BY categoria ORDER BY faturamento DESC NULLS LAST)
