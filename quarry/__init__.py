"""quarry: everyday data work on Spark as composable DataFrame functions.

Subpackages:

* ``functions`` - column expressions (tokenizing, normalizing, sums of amounts, UTC dates).
* ``sources``   - reading and writing text, CSV, Parquet, ORC and catalog tables; delimited-line parsing.
* ``operators`` - relational, text, join, layout and user-function operators over DataFrames.
* ``streaming`` - message-topic decoding, append sinks and running totals with Structured Streaming.
* ``ml``        - text classifiers on review data with ``pyspark.ml`` pipelines.
* ``plans``     - ready-made jobs over the shop tables; each takes ``(spark, data_dir)``.

Operators never create a session, collect a table or print; they return DataFrames and leave
planning and execution to Spark.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions and classes of this package that run inside tasks (user functions, per-partition
# callbacks, table functions) are shipped by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
