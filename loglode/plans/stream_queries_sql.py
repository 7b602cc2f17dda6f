"""Reference SQL (DuckDB dialect) for the final tables of the streaming queries.

A stream's final table is independent of how its input was batched, so it
is stated here as a query over the whole input table.
"""

from loglode.plans.log_queries_sql import (
    _ALL_LINES, _CENTS, _DISTINCT, _IDF, _LINES, _MESSAGE, _TFIDF, _header, _nearest, _pieces, _tf)

STREAM_RECORDS = f"""WITH {_ALL_LINES}, {_pieces('all_lines', extra=', received_at')}, {_header('hdr', 'piece_lines')}
SELECT line_id, event_time, host, {_MESSAGE} AS message, received_at FROM hdr WHERE event_time IS NOT NULL"""

EVENTS_PER_MINUTE = f"""WITH {_ALL_LINES}, {_pieces('all_lines')}, {_header('hdr', 'piece_lines')}
SELECT host, date_trunc('minute', event_time) AS window_start, count(*) AS n_lines
FROM hdr WHERE event_time IS NOT NULL GROUP BY ALL"""

FIRST_SEEN_HOSTS = f"""WITH {_ALL_LINES}, {_pieces('all_lines', extra=', received_at')}, {_header('hdr', 'piece_lines')}
SELECT host, min(event_time) AS first_event, min(received_at) AS first_received, count(*) AS n_lines
FROM hdr WHERE event_time IS NOT NULL GROUP BY host"""

STREAM_SCORES = f"""WITH {_LINES}, {_pieces('lines')}, {_tf('piece_lines', 'tf')}, {_IDF}, {_TFIDF}, {_DISTINCT}, {_CENTS},
held AS (SELECT line_id, any_value(line) AS line FROM holdout_lines WHERE line IS NOT NULL GROUP BY line_id),
{_pieces('held', 'held_pieces')}, {_tf('held_pieces', 'htf', drop_numeric=True)},
hv AS (SELECT line_id, list_transform(range(1, 11), lambda i: tf[i] * w[i]) AS v FROM htf, idfs),
near AS ({_nearest('hv', 'v')})
SELECT line_id, cluster_id FROM near"""

INGESTED_RECORDS = f"""WITH {_ALL_LINES}, {_pieces('all_lines', extra=', received_at')}, {_header('hdr', 'piece_lines')}
SELECT line_id, event_time, host, {_MESSAGE} AS message, line, received_at FROM hdr
WHERE event_time IS NOT NULL AND len(pieces) >= 5"""
