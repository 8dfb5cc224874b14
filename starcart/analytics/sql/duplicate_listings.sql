-- uses: sales_lines, dim_products
WITH listed AS (
    SELECT produto_id, titulo, coalesce(sum(cents), 0) AS cents,
           lower(trim(regexp_replace(titulo, '[\s\v\x85\pZ]+', ' ', 'g'))) AS article
    FROM dim_products LEFT JOIN sales_lines USING (produto_id) GROUP BY ALL
)
SELECT produto_id, min(produto_id) OVER w AS main_id, count(*) OVER w AS listings, titulo,
       cents / 100 AS faturamento, sum(cents) OVER w / 100 AS group_revenue
FROM listed WHERE article <> ''
WINDOW w AS (PARTITION BY article)
QUALIFY listings > 1
