-- uses: all_priced_lines
SELECT l.*, d.data_pedido, strftime(d.data_pedido, '%Y-%m') AS ano_mes,
       date_trunc('month', d.data_pedido)::DATE AS month_start
FROM all_priced_lines l LEFT JOIN order_dates d USING (pedido_id)
WHERE event_id IS NULL
