-- uses: described_days
SELECT o.*, nome_mes, nome_dia
FROM order_dates o LEFT JOIN described_days d ON d.data = o.data_pedido
