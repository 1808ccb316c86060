, classed AS (
    SELECT CASE WHEN DATA_PESQUISA IS NULL THEN 'null'
                WHEN regexp_full_match(DATA_PESQUISA, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     AND try_strptime(DATA_PESQUISA, '%d/%m/%Y') IS NOT NULL THEN 'day_first'
                WHEN regexp_full_match(DATA_PESQUISA, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND try_strptime(DATA_PESQUISA, '%Y-%m-%d') IS NOT NULL THEN 'iso'
                WHEN regexp_full_match(DATA_PESQUISA, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     AND try_strptime(DATA_PESQUISA, '%d/%m/%Y %H:%M:%S') IS NOT NULL THEN 'day_first_time'
                ELSE 'invalid' END AS form,
           coalesce(CASE WHEN regexp_full_match(DATA_PESQUISA, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN try_strptime(DATA_PESQUISA, '%d/%m/%Y') END,
                    CASE WHEN regexp_full_match(DATA_PESQUISA, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN try_strptime(DATA_PESQUISA, '%Y-%m-%d') END,
                    CASE WHEN regexp_full_match(DATA_PESQUISA, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN try_strptime(DATA_PESQUISA, '%d/%m/%Y %H:%M:%S') END)::DATE AS d
    FROM survey_export
)
SELECT f.form, coalesce(c.n_rows, 0)::BIGINT AS n_rows,
       CASE WHEN f.form IN ('null', 'invalid') THEN NULL ELSE c.min_date END AS min_date,
       CASE WHEN f.form IN ('null', 'invalid') THEN NULL ELSE c.max_date END AS max_date
FROM (VALUES ('day_first'), ('iso'), ('day_first_time'), ('null'), ('invalid')) f(form)
LEFT JOIN (SELECT form, count(*) AS n_rows, min(d) AS min_date, max(d) AS max_date FROM classed GROUP BY form) c
       ON c.form = f.form
