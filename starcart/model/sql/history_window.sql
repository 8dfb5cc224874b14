SELECT DATE '2024-12-20' AS start_date, DATE '2026-06-20' AS end_date, 547 AS day_count,
       count(*) FILTER (data_pedido < '2024-12-20') AS dates_before,
       count(*) FILTER (data_pedido BETWEEN '2024-12-20' AND '2026-06-19') AS dates_inside,
       count(*) FILTER (data_pedido > '2026-06-19') AS dates_after
FROM order_dates
