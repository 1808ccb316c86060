SELECT * FROM d_unidade_medida
