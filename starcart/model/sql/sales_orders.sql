-- uses: sales_lines
SELECT pedido_id, cliente_id, data_pedido, month_start, count(*) AS line_count,
       coalesce(sum(cents), 0)::BIGINT AS cents
FROM sales_lines
GROUP BY ALL
