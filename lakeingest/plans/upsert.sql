WITH s AS (
  SELECT * EXCLUDE (rn, lote_em) FROM (
    SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY lote_em DESC, atualizado_em DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM loja_cliente_lote)
  ) WHERE rn = 1
)
SELECT * FROM loja_cliente t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.cliente_id = t.cliente_id)
UNION ALL SELECT * FROM s
