-- Every day between the first and the last recorded date, with its calendar attributes.
WITH days AS (
    SELECT unnest(generate_series(min(data_pedido), max(data_pedido), INTERVAL 1 DAY))::DATE AS data
    FROM order_dates
)
SELECT data, year(data)::INT AS ano, month(data)::INT AS mes,
       ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][mes]
           AS nome_mes,
       strftime(data, '%Y-%m') AS ano_mes, quarter(data)::INT AS trimestre,
       (isodow(data) - 1)::INT AS dia_semana,
       ['Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sab', 'Dom'][isodow(data)] AS nome_dia,
       isodow(data) > 5 AS fim_de_semana
FROM days
