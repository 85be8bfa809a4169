SELECT * FROM (VALUES
  ('cliente_id', 'int', 'bigint', 'type'),
  ('saldo', 'double', 'decimal(12,2)', 'type'),
  ('criado_em', 'timestamp', 'timestamp_ntz', 'type'),
  ('data_nascimento', 'date', NULL, 'missing'),
  ('telefone', NULL, 'string', 'unexpected'),
  ('cidade', NULL, 'string', 'unexpected'),
  ('uf', NULL, 'string', 'unexpected'),
  ('obs', NULL, 'string', 'unexpected'),
  ('atualizado_em', NULL, 'timestamp_ntz', 'unexpected')
) AS t(column_name, expected_type, actual_type, problem)
