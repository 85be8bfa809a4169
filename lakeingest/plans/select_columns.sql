SELECT nome FROM loja_produto
