, g AS (
    SELECT ds_produto, day(dt_referencia)::INT AS nu_dia,
           sum(vl_preco_pesquisado)::DOUBLE / count(vl_preco_pesquisado) AS avg_price
    FROM star GROUP BY ds_produto, day(dt_referencia)
)
SELECT ds_produto, nu_dia, avg_price, (SELECT avg(avg_price) FROM g) AS reference_avg,
       coalesce(avg_price = min(avg_price) OVER (PARTITION BY ds_produto), false) AS is_lowest,
       coalesce(avg_price = max(avg_price) OVER (PARTITION BY ds_produto), false) AS is_highest
FROM g
