SELECT *, '20250630' AS data, 'cliente_full_20250630_120000' AS batch FROM loja_cliente
