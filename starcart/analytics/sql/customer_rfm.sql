-- uses: buying_profiles
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY pedidos) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY faturamento) - 1) // count(*) OVER ())::INT AS m_score
FROM buying_profiles
