SELECT 'loja_cliente' AS table_name, 'saldo_nonnegative' AS rule, count(*) AS n_checked,
       count(*) FILTER (WHERE NOT (saldo >= 0)) AS n_violations FROM loja_cliente
UNION ALL
SELECT 'loja_pedido', 'quantidade_positive', count(*), count(*) FILTER (WHERE NOT (quantidade > 0)) FROM loja_pedido
UNION ALL
SELECT 'loja_pedido', 'valor_nonnegative', count(*), count(*) FILTER (WHERE NOT (valor_total >= 0)) FROM loja_pedido
