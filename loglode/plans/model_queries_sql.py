"""Reference SQL (DuckDB dialect) for the model queries whose result is fixed.

DBSCAN over lines is written over distinct TF-IDF vectors with line counts
as weights (the count of a vector is the number of lines within eps, its
own copies included), with brute-force distances and a recursive walk for
the components.
"""

from loglode.plans.log_queries_sql import _IDF, _LINES, _pieces, _tf

_DV = """dvec AS (SELECT min(line_id) AS rep, v, count(*) AS w FROM tfidf GROUP BY v),
near AS (SELECT a.rep AS ra, b.rep AS rb, b.w AS wb FROM dvec a, dvec b
  WHERE a.rep <> b.rep AND sqrt(list_sum(list_transform(range(1, 11), lambda i: (a.v[i] - b.v[i]) ^ 2))) <= 0.0001),
cnt AS (SELECT d.rep, d.w + coalesce((SELECT sum(wb) FROM near WHERE ra = d.rep), 0) AS n FROM dvec d),
cores AS (SELECT rep FROM cnt WHERE n >= 3),
walk(rep, reach) AS (
  SELECT rep, rep FROM cores
  UNION
  SELECT w.rep, n.rb FROM walk w JOIN near n ON n.ra = w.reach WHERE n.rb IN (SELECT rep FROM cores)),
comp AS (SELECT rep, min(reach) AS root FROM walk GROUP BY rep),
num AS (SELECT root, dense_rank() OVER (ORDER BY root) AS cid FROM (SELECT DISTINCT root FROM comp)),
core_cluster AS (SELECT c.rep, n.cid FROM comp c JOIN num n USING (root)),
border AS (SELECT n.ra AS rep, min(cc.cid) AS cid FROM near n JOIN core_cluster cc ON cc.rep = n.rb
  WHERE n.ra NOT IN (SELECT rep FROM cores) GROUP BY n.ra),
vec_result AS (SELECT d.v, c.n, coalesce(cc.cid, b.cid, 0)::BIGINT AS cluster_id FROM dvec d
  JOIN cnt c USING (rep) LEFT JOIN core_cluster cc USING (rep) LEFT JOIN border b USING (rep))"""

LINE_DBSCAN = f"""WITH RECURSIVE {_LINES}, {_pieces('lines')}, {_tf('piece_lines', 'tf')}, {_IDF},
tfidf AS (SELECT t.line_id, list_transform(range(1, 11), lambda i: t.tf[i] * w[i]) AS v FROM tf t, idfs), {_DV}
SELECT t.line_id, r.cluster_id, l.line FROM tfidf t JOIN vec_result r USING (v) JOIN lines l USING (line_id)"""

ANOMALOUS_LINES = f"""WITH RECURSIVE {_LINES}, {_pieces('lines')}, {_tf('piece_lines', 'tf')}, {_IDF},
tfidf AS (SELECT t.line_id, list_transform(range(1, 11), lambda i: t.tf[i] * w[i]) AS v FROM tf t, idfs), {_DV}
SELECT t.line_id, l.line, r.n AS n_similar FROM tfidf t JOIN vec_result r USING (v) JOIN lines l USING (line_id)
WHERE r.cluster_id = 0"""
