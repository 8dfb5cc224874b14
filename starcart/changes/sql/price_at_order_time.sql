-- uses: feed_lines, product_records
WITH versions AS (
    SELECT *, coalesce(changedAt, TIMESTAMP '0001-01-01') AS since FROM product_records
    QUALIFY row_number() OVER (PARTITION BY produto_id, changedAt ORDER BY update_id DESC) = 1
),
lines AS (SELECT * FROM feed_lines WHERE action = 'create' AND orderedAt IS NOT NULL)
SELECT event_id, line_no, pedido_id, l.produto_id, preco_unit, update_id,
       CASE WHEN NOT deleted THEN preco END AS list_price,
       CASE WHEN isfinite(preco_unit) THEN abs(preco_unit - list_price) > 0.005 END AS differs
FROM lines l ASOF LEFT JOIN versions v ON l.produto_id = v.produto_id AND orderedAt >= since
