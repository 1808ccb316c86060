SELECT strptime(w.batch, '%Y%m%d')::DATE AS batch_date, w.n::BIGINT AS staged_rows,
       coalesce(l.n, 0)::BIGINT AS loaded_rows, (w.n - coalesce(l.n, 0))::BIGINT AS skipped_rows,
       w.wm_after AS watermark_after,
       (SELECT count(*) FROM r_bairro b WHERE b.batch = w.batch)::BIGINT AS new_neighbourhoods,
       (SELECT count(*) FROM r_estabelecimento e WHERE e.batch = w.batch)::BIGINT AS new_stores
FROM watermarks w
LEFT JOIN (SELECT batch, count(*) AS n FROM r_fact GROUP BY batch) l ON l.batch = w.batch
