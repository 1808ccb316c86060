SELECT * FROM d_embalagem
