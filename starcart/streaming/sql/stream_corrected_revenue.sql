-- uses: feed_events
SELECT orderedAt::DATE AS data, count(*) FILTER (action <> 'cancel' AND line_count > 0) AS pedidos,
       count(*) FILTER (action = 'cancel') AS cancelled,
       sum(if(action = 'cancel', 0, cents)) / 100 AS faturamento
FROM feed_events WHERE event_id IN (SELECT max(event_id) FROM cart_feed GROUP BY id)
GROUP BY ALL
