-- uses: fact_sales, backfill_order_dates, dim_products, dim_customers
WITH fact AS (
    SELECT f.* REPLACE (b.data_pedido AS data_pedido)
    FROM fact_sales f JOIN backfill_order_dates b USING (pedido_id)
)
SELECT f.*, p.* EXCLUDE (produto_id), c.* EXCLUDE (cliente_id),
       year(data_pedido)::INT AS ano, month(data_pedido)::INT AS mes,
       ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][mes]
           AS nome_mes,
       strftime(data_pedido, '%Y-%m') AS ano_mes, quarter(data_pedido)::INT AS trimestre,
       (isodow(data_pedido) - 1)::INT AS dia_semana,
       ['Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sab', 'Dom'][isodow(data_pedido)] AS nome_dia,
       isodow(data_pedido) > 5 AS fim_de_semana
FROM fact f
LEFT JOIN dim_products p USING (produto_id)
LEFT JOIN dim_customers c USING (cliente_id)
