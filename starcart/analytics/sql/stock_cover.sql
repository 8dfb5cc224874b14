-- uses: sales_lines, dim_products
WITH sales AS (
    SELECT *, max(data_pedido) OVER () - data_pedido AS days_ago
    FROM sales_lines WHERE quantidade > 0 AND data_pedido IS NOT NULL
)
SELECT produto_id, estoque,
       coalesce(sum(quantidade) FILTER (days_ago < 90), 0)::BIGINT AS units_90d,
       max(data_pedido) AS last_sold, 90 * estoque / nullif(units_90d, 0) AS days_of_cover,
       (estoque > 0 AND units_90d = 0) IS TRUE AS dead_stock
FROM dim_products LEFT JOIN sales USING (produto_id)
GROUP BY produto_id, estoque
