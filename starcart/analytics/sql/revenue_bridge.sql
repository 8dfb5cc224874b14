-- uses: sales_lines
WITH sold AS (
    SELECT produto_id, month_start, sum(cents) AS r, sum(quantidade) AS q
    FROM sales_lines
    WHERE month_start IS NOT NULL AND produto_id IS NOT NULL
      AND quantidade > 0 AND cents IS NOT NULL
    GROUP BY ALL
),
shifted AS (
    SELECT produto_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, r AS r0, q AS q0
    FROM sold
),
pairs AS (SELECT * FROM sold FULL JOIN shifted USING (produto_id, month_start)),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)[2:])::DATE
        AS month_start
    FROM sold
)
SELECT strftime(month_start, '%Y-%m') AS ano_mes,
       coalesce(sum(r0), 0) / 100 AS previous_revenue, coalesce(sum(r), 0) / 100 AS faturamento,
       round(coalesce(fsum((q - q0) * r0 / q0), 0) / 100, 6) AS volume_effect,
       round(coalesce(fsum(r - q * r0 / q0), 0) / 100, 6) AS price_effect,
       coalesce(sum(r) FILTER (q0 IS NULL), 0) / 100 AS gained,
       coalesce(sum(-r0) FILTER (q IS NULL), 0) / 100 AS lost
FROM months LEFT JOIN pairs USING (month_start)
GROUP BY ALL
