"""DuckDB statements of what some operators return, which the tests compare them with."""

#: Over ``pages`` (page_id, url) and ``rules`` (host, path, verdict).
URL_VERDICTS = r"""
WITH parts AS (
    SELECT page_id,
           CASE WHEN contains(url, '://') THEN lower(regexp_extract(url[strpos(url, '://') + 3:], '^[^/?#]*')) ELSE '' END AS host,
           CASE WHEN contains(url, '://') THEN regexp_extract(url[strpos(url, '://') + 3:], '^[^/?#]*([^?#]*)', 1) ELSE '' END AS path
    FROM pages)
SELECT p.page_id, coalesce(any_value(p.host), '') AS host, coalesce(any_value(p.path), '') AS path,
       arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM parts p LEFT JOIN rules r
  ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY p.page_id ORDER BY p.page_id
"""

#: Over ``numbers`` (length), one row per document.
LENGTH_HISTOGRAM = """
WITH counts AS (SELECT length, count(*) AS documents FROM numbers GROUP BY length)
SELECT length, documents, (SELECT count(*) FROM numbers n WHERE n.length <= c.length) AS documents_within,
       (SELECT sum(n.length)::BIGINT FROM numbers n WHERE n.length <= c.length) AS tokens_within,
       (SELECT count(*) FROM numbers n WHERE n.length > c.length) AS documents_beyond,
       (SELECT sum(least(n.length, c.length))::BIGINT FROM numbers n) AS tokens_truncated,
       (SELECT count(*) FROM numbers n WHERE n.length <= c.length) / (SELECT count(*) FROM numbers) AS quantile
FROM counts c ORDER BY length
"""
