-- uses: feed_lines, dim_products
WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, orderedAt) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start,
           categoria, coalesce(cents, 0) AS cents
    FROM feed_lines JOIN dim_products USING (produto_id)
    WHERE action = 'create' AND orderedAt IS NOT NULL
)
SELECT window_start, categoria, sum(cents) / 100 AS faturamento,
       100 * sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY window_start), 0)
           AS pct_do_total
FROM windowed GROUP BY window_start, categoria
