-- uses: active_months
WITH earlier AS (
    SELECT cliente_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active
    FROM active_months
),
states AS (SELECT * FROM active_months FULL JOIN earlier USING (cliente_id, month_start)),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM active_months
)
SELECT strftime(month_start, '%Y-%m') AS ano_mes, count(first_month) AS clientes,
       count(*) FILTER (first_month = month_start) AS first_time,
       count(first_month) FILTER (was_active) AS retained,
       count(*) FILTER (first_month < month_start AND was_active IS NULL) AS returned,
       count(*) FILTER (was_active AND first_month IS NULL) AS lapsed
FROM months LEFT JOIN states USING (month_start)
GROUP BY ALL
