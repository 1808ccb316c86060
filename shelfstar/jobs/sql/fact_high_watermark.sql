SELECT coalesce(max(dt_pesquisa), DATE '1900-01-01') AS watermark FROM fact
