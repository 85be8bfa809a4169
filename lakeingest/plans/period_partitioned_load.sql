SELECT strftime(criado_em, '%Y-%m') AS periodo, count(*) AS n_rows, sum(valor_total) AS valor_total_sum
FROM loja_pedido GROUP BY 1
