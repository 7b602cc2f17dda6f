"""Reference SQL (DuckDB dialect) for the log queries, used as test oracles.

Each constant computes, the plain way, what the query of the same meaning in
:mod:`loglode.plans.log_queries` returns.  Tables are read as views named
after their files (``log_lines``, ``holdout_lines``, ``stop_words``).  The
hash is written out as a fold over UTF-16 units and histograms by direct
comparison, so the SQL shares no code with the Spark side.
"""

_WORD_RE = r"[\p{L}\p{N}_]+(?:[''.\-][\p{L}\p{N}_]+)*"
_WS = r"[ \t\n\r\f\v]+"
_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

_LINES = """lines AS (
  SELECT line_id, any_value(line) AS line FROM log_lines
  WHERE line IS NOT NULL AND length(line) > 50 GROUP BY line_id)"""

_ALL_LINES = """all_lines AS (
  SELECT line_id, any_value(line) AS line, any_value(received_at) AS received_at FROM log_lines
  WHERE line IS NOT NULL GROUP BY line_id)"""


def _pieces(src: str, name: str = "piece_lines", extra: str = "") -> str:
    return f"""{name} AS (
  SELECT line_id, line{extra},
         CASE WHEN len(s) > 0 AND s[len(s)] = '' THEN s[1:len(s)-1] ELSE s END AS pieces
  FROM (SELECT *, regexp_split_to_array(line, '{_WS}') AS s FROM {src}))"""


_STOP = rf"""stop AS (
  SELECT DISTINCT w AS word FROM (
    SELECT unnest(regexp_split_to_array(regexp_replace(line, '^[ \t]*\|', ''), '{_WS}')) AS w
    FROM stop_words WHERE line IS NOT NULL) WHERE w <> ''),
stopset AS (SELECT coalesce(list(word), []) AS sw FROM stop)"""


def _letter_words(x: str) -> str:
    return (f"list_transform(list_filter(regexp_extract_all({x}, '{_WORD_RE}'), "
            rf"lambda w: regexp_full_match(w, '\p{{L}}+')), lambda w: lower(w))")


_WORDS = f"""words AS (
  SELECT line_id, list_filter({_letter_words('line')}, lambda w: NOT list_contains(sw, w)) AS words
  FROM lines, stopset)"""

_UNITS = ("flatten(list_transform(string_split({t}, ''), lambda c: CASE WHEN unicode(c) < 65536 "
          "THEN [unicode(c)::BIGINT] ELSE [55296 + ((unicode(c) - 65536) >> 10), "
          "56320 + ((unicode(c) - 65536) & 1023)] END))")


def _bucket(t: str) -> str:
    h = f"list_reduce({_UNITS.format(t=t)}, lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)"
    signed = f"({h} - CASE WHEN {h} >= 2147483648 THEN 4294967296 ELSE 0 END)"
    return f"((({signed}) % 10) + 10) % 10"


_TF_LIST = "[" + ", ".join(f"count(b) FILTER (WHERE b = {i})" for i in range(10)) + "]::BIGINT[]"


def _tf(src: str, name: str, drop_numeric: bool = False) -> str:
    cond = " WHERE NOT regexp_full_match(t, '[0-9]+')" if drop_numeric else ""
    return f"""{name}_tok AS (SELECT line_id, unnest(pieces[5:]) AS t FROM {src}),
{name}_bk AS (SELECT line_id, {_bucket('t')} AS b FROM {name}_tok{cond}),
{name} AS (SELECT s.line_id, {_TF_LIST} AS tf FROM {src} s LEFT JOIN {name}_bk USING (line_id) GROUP BY s.line_id)"""


_IDF = """idf AS (
  SELECT b AS bucket, df, ln((n + 1.0) / (df + 1.0)) AS idf FROM (
    SELECT i - 1 AS b, (SELECT count(*) FROM tf) AS n,
           (SELECT count(*) FROM tf WHERE tf[i] > 0) AS df FROM range(1, 11) r(i))),
idfs AS (SELECT list(idf ORDER BY bucket) AS w FROM idf)"""

_TFIDF = """tfidf AS (SELECT line_id, tf, list_transform(range(1, 11), lambda i: tf[i] * w[i]) AS v FROM tf, idfs)"""

_DISTINCT = """dv AS (SELECT min(line_id) AS vec_id, any_value(v) AS tfidf, count(*) AS n_lines FROM tfidf GROUP BY tf)"""

_CENTS = """cents AS (SELECT (row_number() OVER (ORDER BY vec_id) - 1)::INT AS cid, tfidf AS c
  FROM (SELECT * FROM dv ORDER BY vec_id LIMIT 100))"""


def _nearest(src: str, vec: str) -> str:
    return f"""SELECT line_id, cid AS cluster_id, d AS sq_distance FROM (
  SELECT line_id, cid, d, row_number() OVER (PARTITION BY line_id ORDER BY d, cid) AS rk FROM (
    SELECT s.line_id, cid, list_sum(list_transform(range(1, 11), lambda i: ({vec}[i] - c[i]) ^ 2)) AS d
    FROM {src} s, cents)) WHERE rk = 1"""


_VOCAB = """counts AS (SELECT term, count(*) AS cnt FROM (SELECT unnest(words) AS term FROM words) GROUP BY term),
vocab AS (SELECT term, (row_number() OVER (ORDER BY cnt DESC, term) - 1)::INT AS term_id, cnt AS term_count
  FROM counts ORDER BY cnt DESC, term LIMIT 10000)"""

_PROGRAM = r"regexp_extract(coalesce(pieces[5], ''), '^[^\[:]*')"

_CLUSTERED = f"""prog AS (SELECT line_id, line, pieces, {_PROGRAM} AS program FROM piece_lines),
clustered AS (SELECT p.*, d.cluster_id FROM prog p JOIN (
  SELECT program, (row_number() OVER (ORDER BY program) - 1)::INT AS cluster_id
  FROM (SELECT DISTINCT program FROM prog)) d USING (program))"""

_LABELS = rf"""samp AS (
  SELECT cluster_id, line_id, rn, list_filter(pieces[5:], lambda t: NOT regexp_full_match(t, '[0-9]+')
         AND regexp_matches(t, '[A-Za-z]')) AS toks
  FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY line_id) AS rn FROM clustered)
  WHERE rn <= 5),
firsts AS (SELECT cluster_id, unnest(toks) AS t, generate_subscripts(toks, 1) AS pos FROM samp WHERE rn = 1),
occ AS (SELECT cluster_id, t, pos, count(*) OVER (PARTITION BY cluster_id, t ORDER BY pos) AS occ FROM firsts),
others AS (SELECT cluster_id, rn, t, count(*) AS c FROM (
  SELECT cluster_id, rn, unnest(toks) AS t FROM samp WHERE rn > 1) GROUP BY ALL),
kept AS (SELECT o.* FROM occ o WHERE NOT EXISTS (
  SELECT 1 FROM samp s LEFT JOIN others x ON x.cluster_id = s.cluster_id AND x.rn = s.rn AND x.t = o.t
  WHERE s.cluster_id = o.cluster_id AND s.rn > 1 AND coalesce(x.c, 0) < o.occ)),
top AS (SELECT cluster_id, list(t ORDER BY pos) AS kept FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY pos) AS k FROM kept) WHERE k <= 20
  GROUP BY cluster_id),
labels AS (
  SELECT c.cluster_id, c.program,
         array_to_string(list_filter({_letter_words("array_to_string(coalesce(t.kept, ['unidentified group']), ' ')")},
                         lambda w: NOT list_contains(sw, w)), '_') AS label
  FROM (SELECT DISTINCT cluster_id, program FROM clustered) c LEFT JOIN top t USING (cluster_id), stopset)"""


def _header(name: str, src: str) -> str:
    m = "list_position(" + _MONTHS + ", pieces[1])"
    ok = (f"{m} IS NOT NULL AND regexp_full_match(coalesce(pieces[2], ''), '[0-9]{{1,2}}') "
          "AND regexp_full_match(coalesce(pieces[3], ''), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
          "AND pieces[4] IS NOT NULL")
    return f"""{name}_raw AS (
  SELECT *, CASE WHEN {ok} THEN {m} END AS mo,
         CASE WHEN {ok} THEN pieces[2]::INT END AS dd,
         CASE WHEN {ok} THEN pieces[3] END AS hms FROM {src}),
{name}_ts AS (
  SELECT *, CASE
     WHEN mo IS NULL THEN NULL
     WHEN dd BETWEEN 1 AND day(last_day(make_date(2026, mo, 1)))
          AND make_timestamp(2026, mo, dd, hms[1:2]::INT, hms[4:5]::INT, hms[7:8]::DOUBLE) <= TIMESTAMP '2026-01-05 00:00:00'
       THEN make_timestamp(2026, mo, dd, hms[1:2]::INT, hms[4:5]::INT, hms[7:8]::DOUBLE)
     WHEN dd BETWEEN 1 AND day(last_day(make_date(2025, mo, 1)))
          AND NOT (dd BETWEEN 1 AND day(last_day(make_date(2026, mo, 1)))
                   AND make_timestamp(2026, mo, dd, hms[1:2]::INT, hms[4:5]::INT, hms[7:8]::DOUBLE) <= TIMESTAMP '2026-01-05 00:00:00')
       THEN make_timestamp(2025, mo, dd, hms[1:2]::INT, hms[4:5]::INT, hms[7:8]::DOUBLE)
     END AS event_time FROM {name}_raw),
{name} AS (SELECT *, epoch(event_time)::BIGINT AS epoch, CASE WHEN event_time IS NOT NULL THEN pieces[4] END AS host
  FROM {name}_ts)"""


_MESSAGE = r"rtrim(regexp_replace(line, '^\S+\s+\S+\s+\S+\s+\S+\s*', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

LONG_LINES = f"""WITH {_LINES}
SELECT line_id, line, length(line)::INT AS length FROM lines"""

LINE_POSITIONS = f"""WITH {_LINES}
SELECT line_id, (row_number() OVER (ORDER BY line_id) - 1)::BIGINT AS row_index FROM lines"""

MESSAGE_TOKENS = f"""WITH {_LINES}, {_pieces('lines')}
SELECT line_id, pieces[5:] AS tokens FROM piece_lines"""

FILTERED_TOKENS = f"""WITH {_LINES}, {_pieces('lines')},
nd AS (SELECT line_id, list_filter(pieces[5:], lambda t: NOT regexp_full_match(t, '[0-9]+')) AS no_digits FROM piece_lines)
SELECT line_id, no_digits, list_filter(no_digits, lambda t: regexp_matches(t, '[A-Za-z]')) AS with_letters FROM nd"""

SYSLOG_HEADERS = f"""WITH {_ALL_LINES}, {_pieces('all_lines')}, {_header('hdr', 'piece_lines')}
SELECT line_id, epoch, host FROM hdr"""

LETTER_WORDS = f"""WITH {_LINES}
SELECT line_id, {_letter_words('line')} AS words FROM lines"""

WORDS_WITHOUT_STOP_WORDS = f"""WITH {_LINES}, {_STOP}, {_WORDS}
SELECT line_id, words FROM words"""

STOP_WORDS = f"""WITH {_STOP} SELECT word FROM stop"""

HASHED_TERM_COUNTS = f"""WITH {_LINES}, {_pieces('lines')}, {_tf('piece_lines', 'tf')}
SELECT line_id, tf FROM tf"""

BUCKET_IDF = f"""WITH {_LINES}, {_pieces('lines')}, {_tf('piece_lines', 'tf')}, {_IDF}
SELECT bucket::INT AS bucket, df::BIGINT AS df, idf FROM idf"""

TFIDF = f"""WITH {_LINES}, {_pieces('lines')}, {_tf('piece_lines', 'tf')}, {_IDF}, {_TFIDF}
SELECT line_id, v AS tfidf FROM tfidf"""

DISTINCT_TFIDF = f"""WITH {_LINES}, {_pieces('lines')}, {_tf('piece_lines', 'tf')}, {_IDF}, {_TFIDF}, {_DISTINCT}
SELECT vec_id, tfidf, n_lines FROM dv"""

NEAREST_STAND_IN_CENTROID = f"""WITH {_LINES}, {_pieces('lines')}, {_tf('piece_lines', 'tf')}, {_IDF}, {_TFIDF}, {_DISTINCT}, {_CENTS}
{_nearest('tfidf', 'v')}"""

HELD_OUT_ASSIGNMENT = f"""WITH {_LINES}, {_pieces('lines')}, {_tf('piece_lines', 'tf')}, {_IDF}, {_TFIDF}, {_DISTINCT}, {_CENTS},
held AS (SELECT line_id, any_value(line) AS line FROM holdout_lines WHERE line IS NOT NULL GROUP BY line_id),
{_pieces('held', 'held_pieces')}, {_tf('held_pieces', 'htf', drop_numeric=True)},
hv AS (SELECT line_id, list_transform(range(1, 11), lambda i: tf[i] * w[i]) AS v FROM htf, idfs),
near AS ({_nearest('hv', 'v')})
SELECT n.line_id, n.cluster_id, h.line FROM near n JOIN held h USING (line_id)"""

UNSEEN_HELD_OUT_VECTORS = f"""WITH {_LINES}, {_pieces('lines')}, {_tf('piece_lines', 'tf')},
held AS (SELECT line_id, any_value(line) AS line FROM holdout_lines WHERE line IS NOT NULL GROUP BY line_id),
{_pieces('held', 'held_pieces')}, {_tf('held_pieces', 'htf', drop_numeric=True)}
SELECT h.line_id, p.line, h.tf FROM htf h JOIN held p USING (line_id)
WHERE NOT EXISTS (SELECT 1 FROM tf t WHERE t.tf = h.tf)"""

WORD_COUNTS = f"""WITH {_LINES}, {_STOP}, {_WORDS}
SELECT term, count(*) AS count FROM (SELECT unnest(words) AS term FROM words) GROUP BY term"""

VOCABULARY = f"""WITH {_LINES}, {_STOP}, {_WORDS}, {_VOCAB}
SELECT term, term_id, term_count FROM vocab"""

LINE_TERM_COUNTS = f"""WITH {_LINES}, {_STOP}, {_WORDS}, {_VOCAB}
SELECT line_id, term_id, count(*) AS count FROM (SELECT line_id, unnest(words) AS term FROM words)
JOIN vocab USING (term) GROUP BY line_id, term_id"""

CORPUS_SUMMARY = f"""WITH {_LINES}, {_STOP}, {_WORDS}, {_VOCAB}
SELECT (SELECT count(*) FROM lines) AS n_documents, (SELECT count(*) FROM vocab) AS n_terms,
       (SELECT coalesce(sum(term_count), 0)::BIGINT FROM vocab) AS n_tokens"""

STAND_IN_TOPIC_SCORES = f"""WITH {_LINES}, {_STOP}, {_WORDS}, {_VOCAB},
occ AS (SELECT line_id, term_id FROM (SELECT line_id, unnest(words) AS term FROM words) JOIN vocab USING (term)),
scores AS (SELECT line_id, z, sum(((term_id + 1) * (z + 3)) % 17)::BIGINT AS score
  FROM occ, range(100) r(z) GROUP BY line_id, z),
best AS (SELECT line_id, z::INT AS topic, score FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, z) AS rk FROM scores) WHERE rk = 1)
SELECT l.line_id, coalesce(b.topic, 0) AS topic, coalesce(b.score, 0)::BIGINT AS score
FROM lines l LEFT JOIN best b USING (line_id)"""

STAND_IN_LINE_EMBEDDINGS = f"""WITH {_LINES}, {_STOP}, {_WORDS},
counts AS (SELECT term, count(*) AS cnt FROM (SELECT unnest(words) AS term FROM words) GROUP BY term),
known AS (SELECT term, row_number() OVER (ORDER BY cnt DESC, term) - 1 AS t FROM counts WHERE cnt >= 5),
occ AS (SELECT line_id, t FROM (SELECT line_id, unnest(words) AS term FROM words) JOIN known USING (term)),
sums AS (SELECT line_id, [sum(((3 * t + 5 * 0) % 7) - 3), sum(((3 * t + 5 * 1) % 7) - 3),
                          sum(((3 * t + 5 * 2) % 7) - 3), sum(((3 * t + 5 * 3) % 7) - 3)]::DOUBLE[] AS e
  FROM occ GROUP BY line_id)
SELECT l.line_id, coalesce(s.e, [0.0, 0.0, 0.0, 0.0]::DOUBLE[]) AS embedding FROM lines l LEFT JOIN sums s USING (line_id)"""

PROGRAM_IDS = f"""WITH {_LINES}, {_pieces('lines')}, {_CLUSTERED}
SELECT program, cluster_id, count(*) AS n_lines FROM clustered GROUP BY program, cluster_id"""

PROGRAM_LABELS = f"""WITH {_LINES}, {_pieces('lines')}, {_STOP}, {_CLUSTERED}, {_LABELS}
SELECT cluster_id, program, label FROM labels"""

LABELLED_LINES = f"""WITH {_LINES}, {_pieces('lines')}, {_STOP}, {_CLUSTERED}, {_LABELS}
SELECT c.line_id, c.cluster_id, l.label, c.line FROM clustered c JOIN labels l USING (cluster_id)"""

METRIC_EVENTS = f"""WITH {_LINES}, {_pieces('lines')}, {_CLUSTERED}, {_header('hdr', 'clustered')}
SELECT (row_number() OVER (ORDER BY epoch, line_id) - 1)::BIGINT AS unique_id, epoch, 1 AS value,
       cluster_id, host, line_id FROM hdr WHERE epoch IS NOT NULL"""

LABELLED_EVENTS = f"""WITH {_LINES}, {_pieces('lines')}, {_STOP}, {_CLUSTERED}, {_LABELS}, {_header('hdr', 'clustered')}
SELECT (row_number() OVER (ORDER BY epoch, line_id) - 1)::BIGINT AS unique_id, epoch, l.label, h.cluster_id,
       host, line_id, line FROM hdr h JOIN labels l USING (cluster_id) WHERE epoch IS NOT NULL"""

TOP_TERMS_PER_PROGRAM = f"""WITH {_LINES}, {_pieces('lines')}, {_STOP},
prog AS (SELECT line_id, line, {_PROGRAM} AS program FROM piece_lines),
pw AS (SELECT program, list_filter({_letter_words('line')}, lambda w: NOT list_contains(sw, w)) AS words FROM prog, stopset),
c AS (SELECT program, term, count(*) AS count FROM (SELECT program, unnest(words) AS term FROM pw) GROUP BY ALL)
SELECT program, rank::INT AS rank, term, count FROM (
  SELECT *, row_number() OVER (PARTITION BY program ORDER BY count DESC, term) AS rank FROM c) WHERE rank <= 10"""

PROGRAM_HOURLY_COUNTS = f"""WITH {_LINES}, {_pieces('lines')},
prog AS (SELECT line_id, line, pieces, {_PROGRAM} AS program FROM piece_lines), {_header('hdr', 'prog')}
SELECT program, date_trunc('hour', event_time) AS hour, count(*) AS n_lines, count(DISTINCT host) AS n_hosts
FROM hdr WHERE event_time IS NOT NULL GROUP BY ALL"""

HOST_ACTIVITY = rf"""WITH {_ALL_LINES}, {_pieces('all_lines', extra=', received_at')}, {_header('hdr', 'piece_lines')}
SELECT host, count(*) AS n_lines, min(event_time) AS first_event, max(event_time) AS last_event,
       count(DISTINCT regexp_extract(pieces[5], '^[^\[:]*')) AS n_programs,
       count(*) FILTER (WHERE received_at::TIMESTAMP > event_time + INTERVAL 1 HOUR) AS n_late
FROM hdr WHERE event_time IS NOT NULL GROUP BY host"""

REPEATED_MESSAGES = f"""WITH {_ALL_LINES}, {_pieces('all_lines')}, {_header('hdr', 'piece_lines')},
m AS (SELECT {_MESSAGE} AS message, host, event_time FROM hdr WHERE event_time IS NOT NULL)
SELECT message, count(*) AS n_lines, count(DISTINCT host) AS n_hosts, min(event_time) AS first_event,
       max(event_time) AS last_event FROM m GROUP BY message HAVING count(*) >= 2"""

LINE_LENGTH_HISTOGRAM = f"""WITH {_ALL_LINES},
v AS (SELECT length(line)::DOUBLE AS x FROM all_lines),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
e AS (SELECT b::INT AS bucket, lo + b * ((hi - lo) / 16) AS lower, lo + (b + 1) * ((hi - lo) / 16) AS upper
      FROM s, range(16) r(b))
SELECT bucket, lower, upper, (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bucket = 15 AND x <= upper))) AS count
FROM e"""
