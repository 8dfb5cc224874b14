SELECT DISTINCT id AS pedido_id FROM raw_carts WHERE len(products) > 0
