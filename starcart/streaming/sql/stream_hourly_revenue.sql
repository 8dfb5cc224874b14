-- uses: feed_lines
SELECT date_trunc('hour', orderedAt) AS hour_start, count(DISTINCT event_id) AS pedidos,
       coalesce(sum(quantidade), 0)::BIGINT AS unidades,
       coalesce(sum(cents), 0) / 100 AS faturamento, faturamento / pedidos AS ticket_medio
FROM feed_lines WHERE action = 'create' AND orderedAt IS NOT NULL
GROUP BY hour_start
