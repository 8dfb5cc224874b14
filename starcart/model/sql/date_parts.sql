-- uses: described_days
SELECT o.*, d.* EXCLUDE (data, nome_mes, nome_dia)
FROM order_dates o LEFT JOIN described_days d ON d.data = o.data_pedido
