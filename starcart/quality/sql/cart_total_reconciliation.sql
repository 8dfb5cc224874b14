-- uses: single_carts
SELECT pedido_id, gross / 100 AS valor_bruto, net / 100 AS valor_liquido,
       total AS source_gross, discountedTotal AS source_net,
       CASE WHEN (isfinite(total) AND isfinite(discountedTotal)) IS NOT TRUE OR unpriced > 0
                THEN 'incomplete'
            WHEN round_even(total * 100, 0) <> gross THEN 'gross_differs'
            WHEN abs(round_even(discountedTotal * 100, 0) - net) > 100 THEN 'net_differs'
       END AS verdict
FROM single_carts WHERE verdict IS NOT NULL
