"""loglode: log mining and density clustering on Spark DataFrames.

The package turns raw syslog lines into token, hash and word-count features,
clusters them (k-means, DBSCAN, leader clustering, topic models), names the
clusters after the words their lines share, and exports time-series events.
Its neighbour joins, DBSCAN, prediction and parameter histograms work on any
table of numeric points.

Layout:

* ``functions``  column expressions (tokenising, hashing, header parsing, distances)
* ``sources``    readers of raw log, stop-word and point tables, and text sinks
* ``operators``  DataFrame -> DataFrame operators (features, joins, clustering, ...)
* ``plans``      end-to-end jobs and the named queries over a data folder
* ``streaming``  Structured Streaming versions of ingest and scoring
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python code (the few Arrow UDFs) inside the tasks, so
# executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
