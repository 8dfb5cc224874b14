-- uses: sales_lines
WITH months AS (
    SELECT ano_mes, sum(cents) AS own, sum(own) OVER recent AS added, count(own) OVER recent AS n
    FROM sales_lines WHERE ano_mes IS NOT NULL GROUP BY ano_mes
    WINDOW recent AS (ORDER BY ano_mes ROWS 2 PRECEDING)
)
SELECT ano_mes, own / 100 AS faturamento,
       sign(added) * ((2 * abs(added) + n) // (2 * nullif(n, 0))) / 100 AS media_movel_3m
FROM months
