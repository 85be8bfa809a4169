SELECT * FROM loja_cliente
