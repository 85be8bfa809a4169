SELECT produto_id, nome, categoria, preco, estoque,
       preco * CAST(estoque AS DOUBLE) AS Valor_Total_Estoque
FROM loja_produto
