-- uses: sales_lines, dim_products
WITH categories AS (
    SELECT categoria, sum(cents) AS part, nullif(sum(part) OVER (), 0) AS whole
    FROM sales_lines JOIN dim_products USING (produto_id) GROUP BY categoria
)
SELECT categoria, part / 100 AS faturamento,
       sign(part * whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole))) / 100
           AS pct_do_total
FROM categories
