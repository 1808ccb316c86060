SELECT * FROM d_produto
