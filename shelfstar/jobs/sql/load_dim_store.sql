SELECT * FROM d_estabelecimento
