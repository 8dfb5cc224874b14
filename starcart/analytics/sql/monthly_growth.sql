-- uses: sales_lines, dim_products
WITH sold AS (
    SELECT categoria, month_start, sum(cents) AS cents
    FROM sales_lines JOIN dim_products USING (produto_id)
    WHERE month_start IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT categoria, unnest((
        SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM sold
    )) AS month_start
    FROM (SELECT DISTINCT categoria FROM sold)
),
series AS (
    SELECT g.*, coalesce(cents, 0) AS own,
           lag(coalesce(cents, 0)) OVER w AS month_ago,
           lag(coalesce(cents, 0), 12) OVER w AS year_ago
    FROM grid g LEFT JOIN sold s
      ON s.month_start = g.month_start AND s.categoria IS NOT DISTINCT FROM g.categoria
    WINDOW w AS (PARTITION BY g.categoria ORDER BY g.month_start)
)
SELECT categoria, strftime(month_start, '%Y-%m') AS ano_mes, own / 100 AS faturamento,
       CASE WHEN month_ago > 0 THEN 100 * (own - month_ago) / month_ago END AS mom_pct,
       CASE WHEN year_ago > 0 THEN 100 * (own - year_ago) / year_ago END AS yoy_pct,
       sum(own) OVER (PARTITION BY categoria, year(month_start) ORDER BY month_start) / 100
           AS year_to_date
FROM series
