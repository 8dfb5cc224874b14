-- uses: sales_orders
SELECT pedido_id, cliente_id, data_pedido, cents / 100 AS valor_pedido,
       row_number() OVER history AS order_no,
       (data_pedido - lag(data_pedido) OVER history)::INT AS days_since_previous,
       sum(cents) OVER history / 100 AS running_value,
       coalesce(sum(cents) OVER recent, 0) / 100 AS value_prior_90d
FROM sales_orders WHERE cliente_id IS NOT NULL AND data_pedido IS NOT NULL
WINDOW history AS (PARTITION BY cliente_id ORDER BY data_pedido, pedido_id),
       recent AS (PARTITION BY cliente_id ORDER BY data_pedido
                  RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
