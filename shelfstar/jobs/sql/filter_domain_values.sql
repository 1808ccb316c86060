SELECT DISTINCT ds_produto AS value FROM star WHERE ds_categoria IN ('HORTIFRUTIGRANJEIROS')
