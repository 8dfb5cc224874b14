-- uses: feed_lines
SELECT e.*, count(l.line_no) AS line_count, coalesce(sum(l.cents), 0)::BIGINT AS cents
FROM (SELECT DISTINCT event_id, id, action, userId, orderedAt, receivedAt FROM cart_feed) e
LEFT JOIN feed_lines l USING (event_id)
GROUP BY ALL
