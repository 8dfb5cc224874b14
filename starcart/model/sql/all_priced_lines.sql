-- The priced lines of stored carts (no event_id) and of distinct feed events.
WITH carts AS (
    SELECT id, userId, products FROM raw_carts
    UNION ALL BY NAME
    SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM cart_feed)
),
entries AS (
    SELECT *, unnest(products) AS entry, generate_subscripts(products, 1)::INT AS line_no FROM carts
),
fields AS (
    SELECT event_id, action, orderedAt, receivedAt, line_no, id AS pedido_id, userId AS cliente_id,
           entry.id AS produto_id, entry.quantity AS quantidade, entry.price AS preco_unit,
           entry.discountPercentage AS desconto_pct
    FROM entries
),
gross AS (SELECT *, round_even(preco_unit * quantidade * 100, 0) / 100 AS g FROM fields),
discount AS (SELECT *, round_even(g * desconto_pct / 100 * 100, 0) / 100 AS d FROM gross),
net AS (SELECT *, round_even((g - d) * 100, 0) / 100 AS n FROM discount)
SELECT * EXCLUDE (g, d, n),
       CASE WHEN isfinite(g) THEN g + 0 END AS valor_bruto,
       CASE WHEN isfinite(d) THEN d + 0 END AS valor_desconto,
       CASE WHEN isfinite(n) THEN n + 0 END AS valor_liquido,
       round(valor_bruto * 100)::BIGINT AS gross_cents,
       round(valor_liquido * 100)::BIGINT AS cents
FROM net
