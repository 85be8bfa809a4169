SELECT 'cliente' AS fk_name, pedido_id, cliente_id AS value FROM loja_pedido o
WHERE cliente_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loja_cliente c WHERE c.cliente_id = o.cliente_id)
UNION ALL
SELECT 'produto', pedido_id, produto_id FROM loja_pedido o
WHERE produto_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loja_produto p WHERE p.produto_id = o.produto_id)
