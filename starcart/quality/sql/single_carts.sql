-- Each cart once, with its number of copies and one copy's amounts.
-- uses: sales_lines
WITH carts AS (
    SELECT id AS pedido_id, userId, total, discountedTotal, count(*) AS copies
    FROM raw_carts GROUP BY ALL
),
lines AS (SELECT DISTINCT pedido_id, line_no, gross_cents, cents FROM sales_lines)
SELECT carts.*, count(line_no) AS line_count, count(line_no) - count(cents) AS unpriced,
       coalesce(sum(gross_cents), 0) AS gross, coalesce(sum(cents), 0) AS net
FROM carts LEFT JOIN lines USING (pedido_id)
GROUP BY ALL
