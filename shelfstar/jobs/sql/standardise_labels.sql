, spelled AS (
    SELECT 'ds_bairro' AS column_name, regexp_replace(CODIGO_BAIRRO, '\.0$', '')::BIGINT AS code, replace(DESCRICAO_BAIRRO, '      ', ' ') AS value FROM survey_raw
    UNION ALL SELECT 'no_cidade', regexp_replace(CODIGO_BAIRRO, '\.0$', '')::BIGINT, CIDADE_ESTABELECIMENTO FROM survey_raw
    UNION ALL SELECT 'ds_embalagem', cd_embalagem, ds_embalagem FROM typed
    UNION ALL SELECT 'ds_embalagem_sigla', cd_embalagem, ds_embalagem_sigla FROM typed
    UNION ALL SELECT 'ds_unidade_medida', cd_unidade_medida, ds_unidade_medida FROM typed
    UNION ALL SELECT 'ds_unidade_medida_sigla', cd_unidade_medida, ds_unidade_medida_sigla FROM typed
    UNION ALL SELECT 'ds_rede', cd_rede, ds_rede FROM typed),
counted AS (
    SELECT column_name, code, value, count(*) AS n,
           row_number() OVER (PARTITION BY column_name, code ORDER BY value IS NULL, count(*) DESC, value) AS place
    FROM spelled GROUP BY column_name, code, value)
SELECT column_name, code,
       coalesce(max(value) FILTER (WHERE place = 1), CASE column_name WHEN 'ds_bairro' THEN 'Não informado' WHEN 'no_cidade' THEN 'CURITIBA' END) AS label,
       count(value) AS n_spellings, coalesce(sum(n) FILTER (WHERE place > 1 AND value IS NOT NULL), 0)::BIGINT AS n_corrected
FROM counted GROUP BY column_name, code
