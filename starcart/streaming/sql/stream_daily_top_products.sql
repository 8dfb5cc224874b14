-- uses: feed_lines, dim_products
WITH totals AS (
    SELECT orderedAt::DATE AS data, produto_id, titulo,
           coalesce(sum(cents), 0) / 100 AS faturamento,
           coalesce(sum(quantidade), 0)::BIGINT AS unidades
    FROM feed_lines JOIN dim_products USING (produto_id)
    WHERE action = 'create' AND orderedAt IS NOT NULL GROUP BY ALL
)
SELECT data, row_number() OVER (PARTITION BY data ORDER BY faturamento DESC, produto_id) AS posicao,
       produto_id, titulo, faturamento, unidades
FROM totals QUALIFY posicao <= 10
