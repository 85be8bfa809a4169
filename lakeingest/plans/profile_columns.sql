SELECT column_name, data_type, non_null, n_rows FROM (VALUES
  ('cliente_id', 'bigint', (SELECT count(cliente_id) FROM loja_cliente)),
  ('nome', 'string', (SELECT count(nome) FROM loja_cliente)),
  ('email', 'string', (SELECT count(email) FROM loja_cliente)),
  ('telefone', 'string', (SELECT count(telefone) FROM loja_cliente)),
  ('cidade', 'string', (SELECT count(cidade) FROM loja_cliente)),
  ('uf', 'string', (SELECT count(uf) FROM loja_cliente)),
  ('saldo', 'decimal(12,2)', (SELECT count(saldo) FROM loja_cliente)),
  ('ativo', 'boolean', (SELECT count(ativo) FROM loja_cliente)),
  ('obs', 'string', (SELECT count(obs) FROM loja_cliente)),
  ('criado_em', 'timestamp_ntz', (SELECT count(criado_em) FROM loja_cliente)),
  ('atualizado_em', 'timestamp_ntz', (SELECT count(atualizado_em) FROM loja_cliente))
) AS t(column_name, data_type, non_null), (SELECT count(*) AS n_rows FROM loja_cliente)
