SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY lote_em DESC, atualizado_em DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM loja_cliente_lote)
) WHERE rn = 1
