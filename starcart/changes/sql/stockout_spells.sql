-- uses: feed_lines
WITH instants AS (
    SELECT DISTINCT ON (id, changedAt) * FROM product_updates ORDER BY update_id DESC
),
turns AS (
    SELECT id, changedAt, NOT deleted AND stock <= 0 AS is_out
    FROM instants WHERE deleted OR stock IS NOT NULL
    QUALIFY is_out IS DISTINCT FROM lag(is_out) OVER (PARTITION BY id ORDER BY changedAt)
),
spells AS (
    SELECT id AS produto_id, changedAt AS started_at,
           lead(changedAt) OVER (PARTITION BY id ORDER BY changedAt) AS ended_at
    FROM turns QUALIFY is_out
)
SELECT s.*, coalesce(sum(quantidade), 0)::BIGINT AS units_ordered
FROM spells s LEFT JOIN feed_lines l
  ON l.produto_id = s.produto_id AND action = 'create' AND quantidade > 0
 AND orderedAt >= started_at AND orderedAt < coalesce(ended_at, 'infinity')
GROUP BY ALL
