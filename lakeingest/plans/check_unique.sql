SELECT cliente_id, count(*) AS n_rows,
       count(DISTINCT (cliente_id, nome, email, telefone, cidade, uf, saldo, ativo, obs, criado_em, atualizado_em, lote_em)) AS n_distinct_rows
FROM loja_cliente_lote GROUP BY cliente_id HAVING count(*) > 1
