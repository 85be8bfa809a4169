SELECT column_name, n_null, n_rows FROM (
  SELECT count(*) AS n_rows,
         count(*) - count(cliente_id) AS cliente_id, count(*) - count(nome) AS nome,
         count(*) - count(email) AS email, count(*) - count(telefone) AS telefone,
         count(*) - count(cidade) AS cidade, count(*) - count(uf) AS uf,
         count(*) - count(saldo) AS saldo, count(*) - count(ativo) AS ativo,
         count(*) - count(obs) AS obs, count(*) - count(criado_em) AS criado_em,
         count(*) - count(atualizado_em) AS atualizado_em
  FROM loja_cliente
) UNPIVOT (n_null FOR column_name IN (cliente_id, nome, email, telefone, cidade, uf, saldo, ativo, obs, criado_em, atualizado_em))
