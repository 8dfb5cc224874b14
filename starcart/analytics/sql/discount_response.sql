-- uses: sales_lines
WITH points AS (
    SELECT category AS categoria, desconto_pct AS x, quantidade AS y
    FROM sales_lines JOIN raw_products ON id = produto_id
    WHERE quantidade > 0 AND desconto_pct BETWEEN 0 AND 100
)
SELECT categoria, count(*) AS line_count,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ^ 2 END AS r_squared
FROM points GROUP BY categoria
