-- uses: sales_orders, dim_calendar
WITH days AS (
    SELECT data, count(pedido_id) AS pedidos
    FROM dim_calendar LEFT JOIN sales_orders ON data_pedido = data GROUP BY ALL
),
judged AS (
    SELECT *, median(pedidos) OVER w AS expected FROM days
    WINDOW w AS (PARTITION BY isodow(data) ORDER BY data ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 8 AND expected > 0
)
SELECT *, pedidos / expected AS ratio, if(pedidos > expected, 'peak', 'dip') AS direction
FROM judged WHERE ratio >= 2 OR ratio <= 0.5
