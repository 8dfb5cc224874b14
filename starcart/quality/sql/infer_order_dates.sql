-- uses: sales_orders
WITH neighbours AS (
    SELECT pedido_id,
           lag(data_pedido IGNORE NULLS) OVER (ORDER BY pedido_id) AS date_before,
           lead(data_pedido IGNORE NULLS) OVER (ORDER BY pedido_id) AS date_after
    FROM sales_orders QUALIFY data_pedido IS NULL
)
SELECT pedido_id, coalesce(date_before, date_after) AS data_pedido, date_before, date_after,
       coalesce(date_before = date_after, false) AS neighbours_agree
FROM neighbours
