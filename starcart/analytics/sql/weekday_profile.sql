-- uses: sales_orders, dim_calendar
SELECT ano, trimestre, dia_semana, nome_dia, fim_de_semana, count(DISTINCT data) AS day_count,
       count(pedido_id) AS pedidos, coalesce(sum(cents), 0) / 100 AS faturamento,
       faturamento / day_count AS revenue_per_day
FROM dim_calendar LEFT JOIN sales_orders ON data_pedido = data
GROUP BY ano, trimestre, dia_semana, nome_dia, fim_de_semana
