-- uses: fact_sales, merge_cart_changes
WITH sides AS (
    SELECT *, false AS is_new FROM fact_sales UNION ALL SELECT *, true FROM merge_cart_changes
)
SELECT strftime(data_pedido, '%Y-%m') AS ano_mes,
       count(*) FILTER (NOT is_new) AS old_lines, count(*) FILTER (is_new) AS new_lines,
       coalesce(sum(round(valor_liquido * 100)) FILTER (NOT is_new), 0) / 100 AS old_revenue,
       coalesce(sum(round(valor_liquido * 100)) FILTER (is_new), 0) / 100 AS faturamento,
       bool_or(pedido_id IN (SELECT id FROM cart_feed)) AS rewritten
FROM sides GROUP BY ano_mes
