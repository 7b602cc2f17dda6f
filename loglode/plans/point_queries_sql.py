"""Reference SQL (DuckDB dialect) for the point queries, used as test oracles.

Written as brute force over all pairs (cross joins and correlated counts) so
they share no logic with the grid joins on the Spark side.  Table views:
``point_rows``, ``probe_points``.
"""

_POINTS = r"""raw AS (SELECT point_id, any_value(csv) AS csv FROM point_rows GROUP BY point_id),
fields AS (SELECT point_id, csv, list_transform(string_split(csv, ','), lambda f: trim(f, ' ' || chr(9))) AS fs FROM raw),
parsed AS (SELECT point_id, csv, fs,
  CASE WHEN csv IS NULL THEN 'null'
       WHEN len(fs) <> 2 THEN 'width'
       WHEN NOT list_bool_and(list_transform(fs, lambda f: regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
            OR NOT list_bool_and(list_transform(fs, lambda f: NOT isinf(TRY_CAST(f AS DOUBLE)))) THEN 'number'
  END AS reason FROM fields),
pts AS (SELECT point_id, fs[1]::DOUBLE AS x, fs[2]::DOUBLE AS y FROM parsed WHERE reason IS NULL)"""

_PAIRS = """pairs AS (SELECT a.point_id AS pa, b.point_id AS pb, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS d
  FROM pts a, pts b WHERE a.point_id < b.point_id AND sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 0.1)"""

PARSED_POINTS = f"""WITH {_POINTS}
SELECT point_id, CASE WHEN reason IS NULL THEN [fs[1]::DOUBLE, fs[2]::DOUBLE] END AS features, reason FROM parsed"""

POINT_BOUNDS = f"""WITH {_POINTS}
SELECT 0 AS dim, min(x) AS lower, max(x) AS upper, count(*) AS n_points FROM pts
UNION ALL SELECT 1, min(y), max(y), count(*) FROM pts"""

POINT_PAIRS_WITHIN_EPS = f"""WITH {_POINTS}, {_PAIRS}
SELECT pa AS point_id_a, pb AS point_id_b, d AS distance FROM pairs"""

PROBE_PAIRS_WITHIN_EPS = f"""WITH {_POINTS},
probes AS (SELECT probe_id, features[1] AS x, features[2] AS y FROM probe_points
  WHERE features IS NOT NULL AND len(features) = 2 AND features[1] IS NOT NULL AND features[2] IS NOT NULL)
SELECT probe_id, point_id, sqrt((p.x - q.x) ^ 2 + (p.y - q.y) ^ 2) AS distance FROM probes p, pts q
WHERE sqrt((p.x - q.x) ^ 2 + (p.y - q.y) ^ 2) <= 0.1"""

NEAREST_NEIGHBORS = f"""WITH {_POINTS},
d AS (SELECT a.point_id, b.point_id AS other, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS dist
  FROM pts a, pts b WHERE a.point_id <> b.point_id)
SELECT point_id, dist AS nn_distance, other AS nn_point_id FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY dist, other) AS rk FROM d) WHERE rk = 1"""

NEIGHBOR_COUNTS = f"""WITH {_POINTS}, {_PAIRS}
SELECT p.point_id, 1 + (SELECT count(*) FROM pairs WHERE pa = p.point_id OR pb = p.point_id) AS n_neighbors FROM pts p"""

NEIGHBOR_COUNTS_BY_MEASURE = f"""WITH {_POINTS},
m AS (SELECT a.point_id, b.point_id AS other,
  sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS euclidean, abs(a.x - b.x) + abs(a.y - b.y) AS manhattan,
  greatest(abs(a.x - b.x), abs(a.y - b.y)) AS chebyshev,
  (CASE WHEN abs(a.x) + abs(b.x) = 0 THEN 0 ELSE abs(a.x - b.x) / (abs(a.x) + abs(b.x)) END) +
  (CASE WHEN abs(a.y) + abs(b.y) = 0 THEN 0 ELSE abs(a.y - b.y) / (abs(a.y) + abs(b.y)) END) AS canberra
  FROM pts a, pts b)
SELECT 'euclidean' AS measure, point_id, count(*) FILTER (WHERE euclidean <= 0.1) AS n_neighbors FROM m GROUP BY point_id
UNION ALL SELECT 'manhattan', point_id, count(*) FILTER (WHERE manhattan <= 0.12) FROM m GROUP BY point_id
UNION ALL SELECT 'chebyshev', point_id, count(*) FILTER (WHERE chebyshev <= 0.08) FROM m GROUP BY point_id
UNION ALL SELECT 'canberra', point_id, count(*) FILTER (WHERE canberra <= 0.001) FROM m GROUP BY point_id"""

_DBSCAN = f"""{_PAIRS},
counts AS (SELECT p.point_id, p.x, p.y, 1 + (SELECT count(*) FROM pairs WHERE pa = p.point_id OR pb = p.point_id) AS n
  FROM pts p),
cores AS (SELECT point_id FROM counts WHERE n >= 10),
core_edges AS (SELECT pa, pb FROM pairs WHERE pa IN (SELECT point_id FROM cores) AND pb IN (SELECT point_id FROM cores)),
walk(point_id, reach) AS (
  SELECT point_id, point_id FROM cores
  UNION
  SELECT w.point_id, CASE WHEN e.pa = w.reach THEN e.pb ELSE e.pa END
  FROM walk w JOIN core_edges e ON e.pa = w.reach OR e.pb = w.reach),
comp AS (SELECT point_id, min(reach) AS root FROM walk GROUP BY point_id),
num AS (SELECT root, dense_rank() OVER (ORDER BY root) AS cid FROM (SELECT DISTINCT root FROM comp)),
core_cluster AS (SELECT c.point_id, n.cid FROM comp c JOIN num n USING (root)),
border AS (SELECT x.point_id, min(cc.cid) AS cid FROM counts x
  JOIN pairs p ON p.pa = x.point_id OR p.pb = x.point_id
  JOIN core_cluster cc ON cc.point_id = CASE WHEN p.pa = x.point_id THEN p.pb ELSE p.pa END
  WHERE x.n < 10 GROUP BY x.point_id),
result AS (SELECT c.point_id, c.x, c.y, c.n AS n_neighbors, c.n >= 10 AS is_core,
  coalesce(cc.cid, b.cid, 0)::BIGINT AS cluster_id
  FROM counts c LEFT JOIN core_cluster cc USING (point_id) LEFT JOIN border b USING (point_id))"""

DBSCAN_POINTS = f"""WITH RECURSIVE {_POINTS}, {_DBSCAN}
SELECT point_id, x, y, n_neighbors, is_core, cluster_id FROM result"""

DBSCAN_CORE_ONLY = f"""WITH RECURSIVE {_POINTS}, {_DBSCAN}
SELECT point_id, is_core, CASE WHEN is_core THEN cluster_id ELSE 0 END AS cluster_id FROM result"""

DBSCAN_NOISE = f"""WITH RECURSIVE {_POINTS}, {_DBSCAN}
SELECT point_id, x, y, n_neighbors FROM result WHERE cluster_id = 0"""

DBSCAN_CLUSTERED = f"""WITH RECURSIVE {_POINTS}, {_DBSCAN}
SELECT point_id, x, y, is_core, cluster_id FROM result WHERE cluster_id <> 0"""

DBSCAN_SUMMARY = f"""WITH RECURSIVE {_POINTS}, {_DBSCAN}
SELECT cluster_id, count(*) AS n_points, count(*) FILTER (WHERE is_core) AS n_core,
  count(*) FILTER (WHERE NOT is_core AND cluster_id <> 0) AS n_border, avg(x) AS mean_x, avg(y) AS mean_y,
  min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y FROM result GROUP BY cluster_id"""

def _histogram(values: str) -> str:
    return f"""v AS ({values}),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
e AS (SELECT b::INT AS bucket, lo + b * ((hi - lo) / 16) AS lower, lo + (b + 1) * ((hi - lo) / 16) AS upper
      FROM s, range(16) r(b) WHERE hi > lo
      UNION ALL SELECT 0, lo, lo FROM s WHERE hi = lo)
SELECT bucket, lower, upper, (SELECT count(*) FROM v WHERE (x >= lower AND x < upper)
  OR ((bucket = 15 OR lower = upper) AND x >= lower AND x <= upper)) AS count FROM e"""


NN_DISTANCE_HISTOGRAM = f"""WITH {_POINTS},
{_histogram("SELECT min(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2)) AS x FROM pts a, pts b WHERE a.point_id <> b.point_id GROUP BY a.point_id")}"""

NEIGHBOR_COUNT_HISTOGRAM = f"""WITH {_POINTS}, {_PAIRS},
{_histogram("SELECT (1 + (SELECT count(*) FROM pairs WHERE pa = p.point_id OR pb = p.point_id))::DOUBLE AS x FROM pts p")}"""
