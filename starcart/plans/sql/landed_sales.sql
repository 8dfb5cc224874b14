-- The landed cart lines with their net value in cents and their made-up date.
-- uses: explode_landed_carts, order_draws
WITH gross AS (
    SELECT l.*, draw, round_even(preco_unit * quantidade * 100, 0) / 100 AS g
    FROM explode_landed_carts l
    JOIN order_draws d ON l.pedido_id IS NOT DISTINCT FROM d.pedido_id AND purpose = 'date'
)
SELECT *, DATE '2024-12-20' + floor(547 * sqrt(draw))::INT AS data_pedido,
       TRY_CAST(round(g * 100) - round_even(g * desconto_pct / 100 * 100, 0) AS BIGINT) AS cents
FROM gross
