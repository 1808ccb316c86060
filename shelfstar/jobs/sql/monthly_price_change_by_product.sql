, m AS (
    SELECT cd_produto, dt_ano, dt_mes, sum(vl_preco_pesquisado)::DOUBLE / count(vl_preco_pesquisado) AS avg_price
    FROM star WHERE sk_data > 0 AND vl_preco_pesquisado IS NOT NULL GROUP BY cd_produto, dt_ano, dt_mes
), p AS (
    SELECT *, lag(avg_price) OVER (PARTITION BY cd_produto ORDER BY dt_ano, dt_mes) AS prev_avg_price FROM m
)
SELECT cd_produto, dt_ano, dt_mes, avg_price, prev_avg_price,
       100.0 * (avg_price - prev_avg_price) / prev_avg_price AS pct_change
FROM p
