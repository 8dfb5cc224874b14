-- uses: feed_events, feed_lines
SELECT e.receivedAt::DATE AS data, count(DISTINCT event_id) AS event_count,
       count(line_no) AS line_count, count(*) FILTER (quantidade <= 0) AS bad_quantity,
       count(*) FILTER (preco_unit < 0) AS bad_price,
       count(DISTINCT cliente_id) FILTER (u.id IS NULL) AS orphan_customers,
       count(DISTINCT produto_id) FILTER (p.id IS NULL) AS orphan_products
FROM feed_events e LEFT JOIN feed_lines USING (event_id)
LEFT JOIN raw_users u ON u.id = cliente_id
LEFT JOIN raw_products p ON p.id = produto_id
GROUP BY ALL
