WITH e AS (
  SELECT cliente_id, lower(nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '')) AS email FROM loja_cliente
)
SELECT email, count(*) AS n_customers, list_sort(list(cliente_id)) AS cliente_ids
FROM e WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2
