WITH v AS (
  SELECT 'produto_id' AS column_name, CAST(produto_id AS DOUBLE) AS x FROM loja_produto
  UNION ALL SELECT 'preco', CASE WHEN isnan(preco) THEN NULL ELSE preco END FROM loja_produto
  UNION ALL SELECT 'estoque', CAST(estoque AS DOUBLE) FROM loja_produto
)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max
FROM v GROUP BY column_name
