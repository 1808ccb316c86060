, exported AS (
    SELECT regexp_replace(CODIGO_PRODUTO, '\.0$', '')::BIGINT AS cd_produto, replace(PRECO_PESQUISADO, ',', '.')::DECIMAL(12,2) AS price,
           date_trunc('month', coalesce(try_strptime(DATA_PESQUISA, '%d/%m/%Y %H:%M:%S'), try_strptime(DATA_PESQUISA, '%d/%m/%Y'),
                                        try_strptime(DATA_PESQUISA, '%Y-%m-%d')))::DATE AS month
    FROM survey_export),
medians AS (SELECT cd_produto, median(price::DOUBLE) AS usual FROM exported GROUP BY cd_produto),
means AS (
    SELECT cd_produto, month, sum(price)::DOUBLE / count(*) AS mean
    FROM exported JOIN medians USING (cd_produto) WHERE price > 0 AND price::DOUBLE <= 10 * usual GROUP BY cd_produto, month),
first_lines AS (
    SELECT regexp_replace(CODIGO_PRODUTO, '\.0$', '')::BIGINT AS cd_produto, arg_min(CATEGORIA_PRODUTO, src_line) AS ds_categoria
    FROM catalogue_raw GROUP BY 1),
changes AS (
    SELECT coalesce(ds_categoria, 'Desconhecido') AS ds_categoria, m.month, count(p.mean) AS n_products, coalesce(avg(ln(m.mean / p.mean)), 0) AS change
    FROM means m LEFT JOIN means p ON p.cd_produto = m.cd_produto AND p.month = m.month - INTERVAL 1 MONTH
    LEFT JOIN first_lines f ON f.cd_produto = m.cd_produto GROUP BY 1, 2)
SELECT ds_categoria, month, n_products, round(100 * exp(sum(change) OVER (PARTITION BY ds_categoria ORDER BY month)), 9) AS price_index
FROM changes
