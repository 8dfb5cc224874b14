-- uses: active_months
WITH sizes AS (
    SELECT first_month, count(DISTINCT cliente_id) AS cohort_size FROM active_months GROUP BY ALL
)
SELECT strftime(first_month, '%Y-%m') AS cohort,
       date_diff('month', first_month, month_start)::INT AS months_since,
       cohort_size, count(*) AS clientes, 100 * count(*) / cohort_size AS retention_pct,
       sum(cents) / 100 AS faturamento,
       sum(sum(cents)) OVER (PARTITION BY first_month ORDER BY month_start) / 100 / cohort_size
           AS value_per_customer
FROM active_months JOIN sizes USING (first_month)
GROUP BY first_month, month_start, cohort_size
