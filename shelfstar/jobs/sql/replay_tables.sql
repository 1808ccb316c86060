-- Set-based statement of loading deliveries one batch at a time.
-- A batch's watermark is the largest survey date of all earlier batches,
-- so a batch loads its rows dated after that.  A natural key's members are
-- the distinct rows of the first batch holding that key, numbered after
-- all earlier batches' members.  {batch_label} names a line's batch.
, batched AS (
    SELECT {batch_label} AS batch, * FROM typed
), batch_stats AS (
    SELECT batch, count(*) AS n, max(dt_pesquisa) AS mx FROM batched GROUP BY batch
), watermarks AS (
    SELECT batch, n,
           coalesce(max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    DATE '1900-01-01') AS wm_before,
           greatest(coalesce(max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                             DATE '1900-01-01'), mx) AS wm_after
    FROM batch_stats
), r_bairro_new AS (
    SELECT DISTINCT b.batch, b.cd_bairro, b.ds_bairro, b.no_cidade
    FROM batched b
    JOIN (SELECT cd_bairro, min(batch) AS fb FROM batched GROUP BY cd_bairro) f
      ON f.cd_bairro = b.cd_bairro AND f.fb = b.batch
), r_bairro AS (
    SELECT row_number() OVER (ORDER BY batch, cd_bairro, ds_bairro NULLS FIRST, no_cidade NULLS FIRST)::BIGINT
               AS sk_bairro, cd_bairro, ds_bairro, no_cidade, batch
    FROM r_bairro_new
    UNION ALL
    SELECT k, k, label, label, NULL FROM sentinels
), r_embalagem AS (
    SELECT row_number() OVER (ORDER BY batch, cd_embalagem, ds_embalagem NULLS FIRST,
                              ds_embalagem_sigla NULLS FIRST)::BIGINT AS sk_embalagem,
           cd_embalagem, ds_embalagem, ds_embalagem_sigla, batch
    FROM (SELECT DISTINCT b.batch, b.cd_embalagem, b.ds_embalagem, b.ds_embalagem_sigla
          FROM batched b
          JOIN (SELECT cd_embalagem, min(batch) AS fb FROM batched GROUP BY cd_embalagem) f
            ON f.cd_embalagem = b.cd_embalagem AND f.fb = b.batch) m
    UNION ALL
    SELECT k, k, label, label, NULL FROM sentinels
), r_unidade AS (
    SELECT row_number() OVER (ORDER BY batch, cd_unidade_medida, ds_unidade_medida NULLS FIRST,
                              ds_unidade_medida_sigla NULLS FIRST)::BIGINT AS sk_unidade_medida,
           cd_unidade_medida, ds_unidade_medida, ds_unidade_medida_sigla, batch
    FROM (SELECT DISTINCT b.batch, b.cd_unidade_medida, b.ds_unidade_medida, b.ds_unidade_medida_sigla
          FROM batched b
          JOIN (SELECT cd_unidade_medida, min(batch) AS fb FROM batched GROUP BY cd_unidade_medida) f
            ON f.cd_unidade_medida = b.cd_unidade_medida AND f.fb = b.batch) m
    UNION ALL
    SELECT k, k, label, label, NULL FROM sentinels
), r_store_new AS (
    SELECT DISTINCT b.batch,
           CASE WHEN length(b.cd_rede::VARCHAR) >= 2 THEN b.cd_rede::VARCHAR ELSE lpad(b.cd_rede::VARCHAR, 2, '0') END
               AS cd_rede,
           CASE WHEN length(b.cd_filial::VARCHAR) >= 4 THEN b.cd_filial::VARCHAR
                ELSE lpad(b.cd_filial::VARCHAR, 4, '0') END AS cd_filial,
           b.ds_endereco, b.nu_endereco, b.ds_complemento_endereco, b.nu_telefone, b.ds_rede, b.ds_razao_social
    FROM batched b
    JOIN (SELECT cd_rede, cd_filial, min(batch) AS fb FROM batched GROUP BY cd_rede, cd_filial) f
      ON f.cd_rede = b.cd_rede AND f.cd_filial = b.cd_filial AND f.fb = b.batch
), r_estabelecimento AS (
    SELECT row_number() OVER (ORDER BY batch, cd_rede::BIGINT, cd_filial::BIGINT, ds_endereco NULLS FIRST,
                              nu_endereco NULLS FIRST, ds_complemento_endereco NULLS FIRST,
                              nu_telefone NULLS FIRST, ds_rede NULLS FIRST,
                              ds_razao_social NULLS FIRST)::BIGINT AS sk_estabelecimento,
           cd_rede || cd_filial AS cd_estabelecimento, cd_rede, cd_filial, ds_endereco, nu_endereco,
           ds_complemento_endereco, nu_telefone, ds_rede, ds_razao_social, batch
    FROM r_store_new
    UNION ALL
    SELECT k, k::VARCHAR, k::VARCHAR, k::VARCHAR, label, k::VARCHAR, label, label, label, label, NULL FROM sentinels
), r_fact AS (
    SELECT coalesce(dd.sk_data, -3)::BIGINT AS sk_data,
           coalesce(dp.sk_produto, -3)::BIGINT AS sk_produto,
           coalesce(db.sk_bairro, -3)::BIGINT AS sk_bairro,
           coalesce(de.sk_estabelecimento, -3)::BIGINT AS sk_estabelecimento,
           coalesce(du.sk_unidade_medida, -3)::BIGINT AS sk_unidade_medida,
           coalesce(dm.sk_embalagem, -3)::BIGINT AS sk_embalagem,
           t.dt_pesquisa, t.vl_preco_pesquisado, t.batch
    FROM batched t
    JOIN watermarks w ON w.batch = t.batch AND t.dt_pesquisa > w.wm_before
    LEFT JOIN d_data dd ON dd.dt_referencia = t.dt_pesquisa
    LEFT JOIN d_produto dp ON dp.cd_produto = t.cd_produto
    LEFT JOIN (SELECT cd_bairro, min(sk_bairro) AS sk_bairro FROM r_bairro GROUP BY cd_bairro) db
           ON db.cd_bairro = t.cd_bairro
    LEFT JOIN (SELECT cd_rede::BIGINT AS r, cd_filial::BIGINT AS f, min(sk_estabelecimento) AS sk_estabelecimento
               FROM r_estabelecimento GROUP BY 1, 2) de ON de.r = t.cd_rede AND de.f = t.cd_filial
    LEFT JOIN (SELECT cd_unidade_medida, min(sk_unidade_medida) AS sk_unidade_medida FROM r_unidade GROUP BY 1) du
           ON du.cd_unidade_medida = t.cd_unidade_medida
    LEFT JOIN (SELECT cd_embalagem, min(sk_embalagem) AS sk_embalagem FROM r_embalagem GROUP BY 1) dm
           ON dm.cd_embalagem = t.cd_embalagem
)
