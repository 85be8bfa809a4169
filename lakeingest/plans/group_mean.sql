SELECT categoria, avg(CASE WHEN isnan(preco) THEN NULL ELSE preco END) AS Preco_Medio
FROM loja_produto GROUP BY categoria
