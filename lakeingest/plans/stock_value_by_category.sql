SELECT categoria, count(*) AS n_products,
       sum(CASE WHEN preco IS NOT NULL AND NOT isnan(preco) AND estoque IS NOT NULL
                THEN preco * estoque END) AS stock_value
FROM loja_produto GROUP BY categoria
