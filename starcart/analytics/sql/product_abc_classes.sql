-- uses: product_revenue
WITH ranked AS (
    SELECT *, round(faturamento * 100)::BIGINT AS cents, row_number() OVER w AS posicao,
           sum(round(faturamento * 100)::BIGINT) OVER w AS so_far,
           sum(round(faturamento * 100)::BIGINT) OVER () AS whole
    FROM product_revenue WHERE faturamento > 0
    WINDOW w AS (ORDER BY faturamento DESC, produto_id)
)
SELECT produto_id, titulo, categoria, faturamento, coalesce(unidades, 0) AS unidades, posicao,
       100 * so_far / whole AS cumulative_pct,
       CASE WHEN 100 * (so_far - cents) < 80 * whole THEN 'A'
            WHEN 100 * (so_far - cents) < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
