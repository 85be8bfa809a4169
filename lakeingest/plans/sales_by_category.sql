SELECT lower(nullif(regexp_replace(p.categoria, '^\s+|\s+$', '', 'g'), '')) AS categoria,
       count(*) AS n_orders, sum(o.quantidade) AS quantidade_sum, sum(o.valor_total) AS valor_total_sum
FROM loja_pedido o LEFT JOIN loja_produto p ON o.produto_id = p.produto_id
GROUP BY 1
