"""tessera: Spark jobs for wide-column cells, key-value command logs, sensor and message streams.

Subpackages:

- ``sources``: table, stream, text and JDBC readers
- ``functions``: column expressions for byte codecs and text rules
- ``operators``: reusable DataFrame transformations (cells, ordering, keyed data, user code)
- ``plans``: the jobs, each a function of ``(spark, data_dir)``
- ``streaming``: Structured Streaming jobs
- ``sinks``: table and file writers
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run in Python workers (row functions, list
# replays, partition writers) travel by value, so executors do not need the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
