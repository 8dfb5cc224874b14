-- uses: product_revenue
SELECT * FROM product_revenue ORDER BY faturamento DESC NULLS LAST, produto_id LIMIT 10
