SELECT count(*) > 0 AS landed, count(*) AS rows FROM loja_pedido
