-- uses: sales_orders, dim_customers
WITH buyers AS (
    SELECT pais, estado, cliente_id, count(*) AS pedidos, sum(cents) AS cents
    FROM sales_orders JOIN dim_customers USING (cliente_id) GROUP BY ALL
)
SELECT pais, estado,
       row_number() OVER (PARTITION BY pais, estado ORDER BY cents DESC, cliente_id) AS posicao,
       cliente_id, pedidos, cents / 100 AS faturamento,
       100 * cents / nullif(sum(cents) OVER (PARTITION BY pais, estado), 0) AS pct_of_state
FROM buyers QUALIFY posicao <= 10
