SELECT produto_id, nome, categoria, preco, estoque FROM loja_produto WHERE categoria = 'Laticínio'
