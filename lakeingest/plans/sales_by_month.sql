SELECT strftime(criado_em, '%Y-%m') AS periodo, count(*) AS n_orders,
       count(DISTINCT cliente_id) AS n_customers, sum(valor_total) AS valor_total_sum,
       sum(quantidade) AS quantidade_sum
FROM loja_pedido GROUP BY 1
