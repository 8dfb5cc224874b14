-- uses: sales_lines
WITH days AS (
    SELECT produto_id, data_pedido AS data, coalesce(sum(cents), 0) AS cents,
           coalesce(sum(quantidade), 0)::BIGINT AS unidades
    FROM sales_lines WHERE produto_id IS NOT NULL AND data_pedido IS NOT NULL GROUP BY ALL
)
SELECT produto_id, data, cents / 100 AS faturamento, unidades,
       sum(cents) OVER one_week / 100 AS revenue_7d,
       sum(cents) OVER four_weeks / 100 AS revenue_28d,
       count(*) OVER four_weeks AS selling_days_28d
FROM days
WINDOW one_week AS (PARTITION BY produto_id ORDER BY data RANGE INTERVAL 6 DAY PRECEDING),
       four_weeks AS (PARTITION BY produto_id ORDER BY data RANGE INTERVAL 27 DAY PRECEDING)
