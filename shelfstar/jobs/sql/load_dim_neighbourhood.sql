SELECT * FROM d_bairro
