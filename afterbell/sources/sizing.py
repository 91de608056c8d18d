"""Partition counts based on input size.

Spark coalesces shuffle partitions by compressed size. Bars compress so well that a coalesced
partition holds millions of rows, too many for a step that adds columns or sorts repeatedly.
"""

import math
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame

from afterbell.session import shuffle_partitions
from afterbell.sources.filesystem import Folder

# Target input bytes per task, equivalent to about a third of a million bars.
TASK_BYTES = 8 << 20

# Maximum number of files sampled to estimate input size. Affects parallelism only, never results.
_FILE_SAMPLE_SIZE = 32


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate a partition count that bounds input per task, as a multiple of the core count."""
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    if not files:
        return shuffle_partitions(spark)
    sampled_files = files[:: math.ceil(len(files) / _FILE_SAMPLE_SIZE)]
    estimated_bytes = len(files) * fmean(
        Folder(spark, unquote(uri)).size_in_bytes() for uri in sampled_files
    )
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(estimated_bytes / TASK_BYTES / cores), 1)


def repartition_by_date(rows: DataFrame) -> DataFrame:
    """Range-partition rows by date and stock into partitions of bounded size.

    Rows with the same stock and date are colocated. Large dates are split at stock boundaries, so
    the partitions also produce well-sized files for a date-partitioned table.
    """
    return rows.repartitionByRange(
        estimate_num_partitions(rows), "trade_date", "stock_id"
    )


def repartition_by_stock(bars: DataFrame) -> DataFrame:
    """Hash-partition bars by stock into partitions of bounded size.

    Windows partitioned by stock then need no further shuffle.
    """
    return bars.repartition(estimate_num_partitions(bars), "stock_id")
