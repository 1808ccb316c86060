, packs AS (
    SELECT regexp_replace(CODIGO_PRODUTO, '\.0$', '')::BIGINT AS cd_produto, regexp_replace(UNIDADE, '^\s+|\s+$', '', 'g') AS pack
    FROM catalogue_raw
    QUALIFY row_number() OVER (PARTITION BY regexp_replace(CODIGO_PRODUTO, '\.0$', '')::BIGINT ORDER BY src_line) = 1
), sizes AS (
    SELECT cd_produto, left(pack, length(pack) - 2)::DOUBLE * CASE right(pack, 2) WHEN 'GR' THEN 0.001 WHEN 'ML' THEN 0.001 WHEN 'DZ' THEN 12 ELSE 1 END::DOUBLE AS quantity,
           CASE right(pack, 2) WHEN 'GR' THEN 'KG' WHEN 'ML' THEN 'LT' WHEN 'DZ' THEN 'UN' ELSE right(pack, 2) END AS base_unit
    FROM packs
), means AS (
    SELECT cd_produto, ds_produto, ds_categoria, sum(vl_preco_pesquisado)::DOUBLE / count(*) AS mean_price
    FROM star WHERE vl_preco_pesquisado IS NOT NULL AND sk_produto > 0 GROUP BY ALL
), priced AS (
    SELECT cd_produto, ds_produto, ds_categoria, base_unit, CASE WHEN quantity <> 0 THEN mean_price / quantity END AS unit_price
    FROM means JOIN sizes USING (cd_produto)
), cheapest AS (
    SELECT ds_categoria, base_unit, min(unit_price) AS lowest FROM priced GROUP BY ALL
)
SELECT cd_produto, ds_produto, ds_categoria, base_unit, unit_price, CASE WHEN lowest <> 0 THEN unit_price / lowest END AS times_cheapest
FROM priced JOIN cheapest USING (ds_categoria, base_unit)
