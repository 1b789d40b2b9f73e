"""Audited data marts, k-means segments and resource-usage reports on Apache Spark."""

import sys

from pyspark import cloudpickle

from larder.spec import LINE_ITEMS, NUTRITION, DatasetSpec

__all__ = ["LINE_ITEMS", "NUTRITION", "DatasetSpec"]

# Serialise the NumPy helpers with their tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
