"""panelflow: Spark-native ingest and analytics for episodic-comic reading events.

Data moves through four shapes: topic records (messages) -> events (the
18-field event table) -> reads (one row per episode view) -> summaries.
Every operator is a ``DataFrame -> DataFrame`` function built on Spark SQL
expressions; the ``plans`` package wires them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Python functions run by tasks (pandas UDFs, state functions) travel with the
# task, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schema"]
