SELECT pedido_id, criado_em, criado_em + INTERVAL 3 HOUR AS criado_em_utc FROM loja_pedido
