WITH per AS (
  SELECT strftime(criado_em, '%Y-%m') AS periodo,
         lower(nullif(regexp_replace(status, '^\s+|\s+$', '', 'g'), '')) AS status,
         count(*) AS n_orders, sum(valor_total) AS valor_total_sum
  FROM loja_pedido GROUP BY 1, 2
)
SELECT *, n_orders / sum(n_orders) OVER (PARTITION BY periodo) AS share FROM per
