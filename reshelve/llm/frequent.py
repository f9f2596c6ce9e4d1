"""Fetch a bounded number of the most frequent values from a large table of counts."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS_PER_DOUBLING = 4


def most_frequent(counts: DataFrame, max_rows: int) -> pa.Table:
    """Collect the rows that meet the lowest `count` threshold yielding at most `max_rows` rows.

    The threshold comes from a log-scale histogram, so the table is scanned twice. A sort with a
    limit would send `max_rows` rows from every partition to a single task.
    """
    count_bin = F.floor(BINS_PER_DOUBLING * F.log2("count"))
    min_bin, n_rows = math.inf, 0
    for bin_id, bin_size in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        n_rows += bin_size
        if n_rows <= max_rows:
            min_bin = bin_id
    return counts.where(count_bin >= min_bin).toArrow()
