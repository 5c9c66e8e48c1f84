"""newsfold: daily news-coverage snapshots built with Spark.

From tables of captured aggregator pages and redirect logs the library
extracts sections, stories and grouped article links, resolves wrapper
links to publisher URLs, nests daily snapshots, keeps an archive that can
be refreshed in batch or as a stream, and audits it for gaps.
"""

import sys

from pyspark import cloudpickle

__all__ = ["jobs"]

# Tasks carry this package's code along, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
