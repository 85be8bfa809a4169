SELECT cliente_id,
  nullif(regexp_replace(nome, '^\s+|\s+$', '', 'g'), '') AS nome,
  lower(nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '')) AS email,
  nullif(regexp_replace(telefone, '^\s+|\s+$', '', 'g'), '') AS telefone,
  nullif(regexp_replace(cidade, '^\s+|\s+$', '', 'g'), '') AS cidade,
  upper(nullif(regexp_replace(uf, '^\s+|\s+$', '', 'g'), '')) AS uf,
  saldo, ativo, obs, criado_em, atualizado_em
FROM loja_cliente
