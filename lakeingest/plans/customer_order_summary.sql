SELECT c.cliente_id, count(o.pedido_id) AS n_orders, sum(o.valor_total) AS valor_total_sum,
       min(o.criado_em) AS first_order, max(o.criado_em) AS last_order
FROM loja_cliente c LEFT JOIN loja_pedido o ON o.cliente_id = c.cliente_id
GROUP BY c.cliente_id
