-- Every pair of stores of a city is priced in full.
, basket AS (
    SELECT cd_produto FROM star WHERE sk_produto > 0 GROUP BY cd_produto ORDER BY count(*) DESC, cd_produto LIMIT 5
), prices AS (
    SELECT cd_rede, cd_filial, cd_produto, vl_preco_pesquisado AS price
    FROM star WHERE vl_preco_pesquisado IS NOT NULL AND sk_produto > 0 AND cd_produto IN (SELECT cd_produto FROM basket)
    QUALIFY row_number() OVER (PARTITION BY cd_rede, cd_filial, cd_produto ORDER BY dt_pesquisa DESC, vl_preco_pesquisado) = 1
), stores AS (
    SELECT DISTINCT no_cidade, cd_rede, cd_filial FROM star
), offers AS (
    SELECT no_cidade, s.cd_rede, s.cd_filial, b.cd_produto, price
    FROM stores s CROSS JOIN basket b LEFT JOIN prices p ON p.cd_rede = s.cd_rede AND p.cd_filial = s.cd_filial AND p.cd_produto = b.cd_produto
), trips AS (
    SELECT a.no_cidade, a.cd_rede AS rede_1, a.cd_filial AS filial_1, b.cd_rede AS rede_2, b.cd_filial AS filial_2,
           sum(least(a.price, b.price)) AS trip_cost
    FROM offers a JOIN offers b ON a.no_cidade = b.no_cidade AND a.cd_produto = b.cd_produto
        AND (a.cd_rede, a.cd_filial) < (b.cd_rede, b.cd_filial)
    GROUP BY ALL HAVING count(least(a.price, b.price)) = (SELECT count(*) FROM basket)
), single AS (
    SELECT no_cidade, min(cost) AS single_cost
    FROM (SELECT no_cidade, sum(price) AS cost FROM offers GROUP BY no_cidade, cd_rede, cd_filial
          HAVING count(price) = (SELECT count(*) FROM basket)) whole
    GROUP BY no_cidade
)
SELECT no_cidade, rede_1, filial_1, rede_2, filial_2, trip_cost::DECIMAL(14,2) AS trip_cost, single_cost::DECIMAL(14,2) AS single_cost
FROM trips LEFT JOIN single USING (no_cidade)
QUALIFY row_number() OVER (PARTITION BY no_cidade ORDER BY trip_cost, rede_1, filial_1, rede_2, filial_2) = 1
