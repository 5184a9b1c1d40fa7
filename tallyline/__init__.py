"""tallyline: Spark jobs for delimited text registers and keyed message topics.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column``
functions that compose with ``DataFrame.transform``:

* ``functions``  column expressions (NUL stripping, blank tests, tab fields,
  strict number parsing, space-split word counts, key:value splitting,
  feed-line rendering);
* ``sources``    table, topic and text readers, landing and publishing;
* ``operators``  batch jobs over registers and topics (reports, word windows,
  name changelogs, as-of enrichment);
* ``streaming``  the same work as Structured Streaming queries with
  checkpoints, exactly-once sinks and keyed state;
* ``plans``      end-to-end jobs that read a data folder and return results,
  runnable by name from the command line.
"""

import sys

from pyspark import cloudpickle

__all__ = ["functions", "sources", "operators", "streaming", "plans"]

# Functions that run in Python workers are sent whole, so workers don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
