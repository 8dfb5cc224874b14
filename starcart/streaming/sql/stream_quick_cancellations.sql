-- uses: feed_events
SELECT c.event_id AS create_event_id, x.event_id AS cancel_event_id, id AS pedido_id,
       c.userId AS cliente_id,
       date_diff('microsecond', c.receivedAt, x.receivedAt) / 1000000 AS seconds_between,
       c.cents / 100 AS valor_pedido
FROM feed_events c JOIN feed_events x USING (id)
WHERE c.action = 'create' AND x.action = 'cancel' AND abs(seconds_between) <= 86400
