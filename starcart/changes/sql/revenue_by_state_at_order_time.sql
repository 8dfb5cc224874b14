-- uses: feed_events, customer_records
WITH homes AS (
    SELECT *, coalesce(changedAt, TIMESTAMP '0001-01-01') AS since FROM customer_records
    QUALIFY row_number() OVER (PARTITION BY cliente_id, changedAt ORDER BY update_id DESC) = 1
),
views AS (
    SELECT *, unnest([false, true]) AS is_now, unnest([orderedAt, TIMESTAMP '9999-12-31']) AS moment
    FROM feed_events WHERE action = 'create' AND orderedAt IS NOT NULL AND line_count > 0
)
SELECT pais, estado,
       count(*) FILTER (NOT is_now) AS orders_then, sum(if(is_now, 0, cents)) / 100 AS revenue_then,
       count(*) FILTER (is_now) AS orders_now, sum(if(is_now, cents, 0)) / 100 AS revenue_now
FROM views ASOF LEFT JOIN homes ON userId = cliente_id AND moment >= since
GROUP BY ALL
