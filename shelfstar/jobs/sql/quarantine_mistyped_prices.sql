, once AS (
    SELECT src_file, src_line, any_value(dt_pesquisa) AS dt_pesquisa, any_value(cd_produto) AS cd_produto, max(vl_preco_pesquisado) AS price
    FROM typed GROUP BY src_file, src_line),
placed AS (
    SELECT cd_produto, price, row_number() OVER (PARTITION BY cd_produto ORDER BY price) AS i, count(*) OVER (PARTITION BY cd_produto) AS n
    FROM once WHERE price IS NOT NULL),
medians AS (
    SELECT cd_produto, ((sum(price) FILTER (WHERE i = (n + 1) // 2) + sum(price) FILTER (WHERE i = (n + 2) // 2))::DECIMAL(13,2) * 0.5)::DECIMAL(13,3) AS median_price
    FROM placed GROUP BY cd_produto)
SELECT src_file, src_line, dt_pesquisa, o.cd_produto, price AS vl_preco_pesquisado, median_price
FROM once o JOIN medians m ON o.cd_produto = m.cd_produto
WHERE price > 10 * median_price
