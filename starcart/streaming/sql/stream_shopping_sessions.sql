-- uses: feed_events
WITH orders AS (
    SELECT *, orderedAt > lag(orderedAt) OVER history + INTERVAL 30 MINUTE AS after_pause
    FROM feed_events WHERE action = 'create' AND userId IS NOT NULL AND orderedAt IS NOT NULL
    WINDOW history AS (PARTITION BY userId ORDER BY orderedAt)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userId ORDER BY orderedAt) AS pauses
    FROM orders
)
SELECT userId AS cliente_id, min(orderedAt) AS started_at, max(orderedAt) AS ended_at,
       count(*) AS cart_count, sum(cents) / 100 AS faturamento
FROM numbered GROUP BY userId, pauses
