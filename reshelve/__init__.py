"""Migrate large collections of keyed, nested documents with Apache Spark."""

import sys

from pyspark import cloudpickle

from reshelve.operators.paging import Page
from reshelve.plans.migration import Migration, Report
from reshelve.storage.collection import Collection
from reshelve.storage.store import Alias, Store

__all__ = ["Alias", "Collection", "Migration", "Page", "Report", "Store"]

# Pickle task helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
