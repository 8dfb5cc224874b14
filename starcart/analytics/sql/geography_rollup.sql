-- uses: sales_orders, dim_customers
WITH places AS (
    SELECT (3 - bit_count(grouping(pais, estado, cidade)))::INT AS depth, pais, estado, cidade,
           sum(cents) / 100 AS faturamento, count(*) AS pedidos,
           count(DISTINCT cliente_id) AS clientes
    FROM sales_orders JOIN dim_customers USING (cliente_id)
    GROUP BY ROLLUP (pais, estado, cidade) HAVING count(*) > 0
)
SELECT p.*, 100 * p.faturamento / nullif(up.faturamento, 0) AS pct_of_parent
FROM places p LEFT JOIN places up
  ON up.depth = p.depth - 1
 AND (up.depth < 1 OR up.pais IS NOT DISTINCT FROM p.pais)
 AND (up.depth < 2 OR up.estado IS NOT DISTINCT FROM p.estado)
