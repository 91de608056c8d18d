"""Parquet tables with explicit schemas and idempotent writes.

Rows are replaced using Spark's dynamic partition overwrite, which stages new files and swaps
partition directories only after every task succeeds. A job can therefore read the partitions it
overwrites, and executor loss or job failure leaves them intact. Concurrent writers to a table are
not supported.
"""

import random
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from afterbell.functions.calendar import collect_distinct_dates
from afterbell.functions.sql import date_in, date_literal
from afterbell.schemas import Columns, to_ddl
from afterbell.session import cached
from afterbell.sources.filesystem import Folder

# Supported partition granularities, from finest to coarsest.
GRAINS = ("day", "month", "year")

# Default number of buckets for a table bucketed by stock.
STOCK_BUCKETS = 64

# Combines the existing and incoming rows into the rows to write.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class Table:
    """A single-partition table for data that is overwritten in full.

    On writes that accept it, set ``spread`` to skip the shuffle when the input partitioning already
    produces well-sized files.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Columns, key: list[str]
    ):
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path
        self.columns = columns
        self.key = key

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self._root.exists()

    def read(self) -> DataFrame:
        """Read the current rows. Call again after a write, which may have replaced the files."""
        return self._scan(self._folders())

    def append(self, df: DataFrame, spread: bool = False) -> None:
        """Append rows without checking for existing keys."""
        self.finish_swap()
        # Use a unique attempt ID so this write does not commit files left by a killed job.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = self._writer(df, spread).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").save()

    def replace(self, df: DataFrame, spread: bool = False) -> None:
        """Overwrite the entire table with ``df``."""
        self.finish_swap()
        self._rewrite(self._folders(), df, spread)

    def merge(self, df: DataFrame, merge_fn: MergeFunction) -> None:
        """Overwrite the table with ``merge_fn(existing_df, df)``."""
        self.finish_swap()
        with cached(df):
            self.replace(merge_fn(self.read(), df))

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same key."""

        def merge_by_key(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(
                incoming_df.select(*self.key), self.key, "left_anti"
            )
            return unchanged_df.unionByName(incoming_df)

        self.merge(df.select(*self.columns), merge_by_key)

    def finish_swap(self) -> None:
        """Recover partitions left missing by a crash between Spark's delete and rename steps."""
        for staging_dir in self._root.folders_holding(".spark-staging-*/_SUCCESS"):
            for partition in set(staging_dir.names()) - set(self._root.names()):
                (staging_dir / partition).move_to(self._root / partition)

    def _partitioning(self) -> tuple[str, str]:
        """Return the partition column name and the SQL expression that computes it."""
        return "version", "'current'"

    def _arrange(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Rebalance rows to produce well-sized output files."""
        return df.hint("rebalance")

    def _sort(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Apply the table's file sort order, if any, within each Spark partition."""
        return df

    def _folders(self) -> list[str]:
        """List the partition directories. Nothing else under the table path is read or replaced."""
        partition_col, _ = self._partitioning()
        return sorted(
            name for name in self._root.names() if name.startswith(f"{partition_col}=")
        )

    def _scan(self, partitions: list[str]) -> DataFrame:
        if not partitions:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        paths = [f"{self.path}/{partition}" for partition in partitions]
        return self.spark.read.schema(to_ddl(self.columns)).parquet(*paths)

    def _writer(self, df: DataFrame, spread: bool = False) -> DataFrameWriter:
        partition_col, partition_expr = self._partitioning()
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        typed_df = df.selectExpr(*cast_exprs, f"{partition_expr} AS {partition_col}")
        output_df = self._sort(
            typed_df if spread else self._arrange(typed_df, partition_col),
            partition_col,
        )
        writer = output_df.write.format("parquet").partitionBy(partition_col)
        return writer.options(path=self.path, compression="zstd")

    def _overwrite(self, df: DataFrame, spread: bool = False) -> None:
        """Overwrite only the partitions that have rows in ``df``."""
        writer = self._writer(df, spread)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save()

    def _rewrite(
        self, partitions: list[str], df: DataFrame, spread: bool = False
    ) -> None:
        """Replace the full contents of ``partitions`` with ``df``, which may add new partitions."""
        partition_dirs = [self._root / partition for partition in partitions]
        old_files = [
            next(partition_dir.names(), None) for partition_dir in partition_dirs
        ]
        self._overwrite(df, spread)
        # Dynamic overwrite skips partitions with no new rows, so clear any whose old file remains.
        for partition_dir, old_file in zip(partition_dirs, old_files):
            if old_file and (partition_dir / old_file).exists():
                empty_writer = self._writer(self._scan([])).option(
                    "path", partition_dir.path
                )
                empty_writer.mode("overwrite").option(
                    "partitionOverwriteMode", "static"
                ).save()


class DatePartitionedTable(Table):
    """A date-partitioned table whose reads and writes touch only the relevant partitions.

    Partitions are daily by default. A new table can use a coarser ``grain``, but replacing one date
    then rewrites its entire partition. An existing table infers its grain from its directory names.
    Rows with the same key must have the same date, and dates must not be null. Passing the optional
    ``dates`` to a write avoids a scan to find them; they must cover every input row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: list[str],
        date_column: str = "trade_date",
        grain: str = "day",
    ):
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
        super().__init__(spark, path, columns, key)
        self.date_column = date_column
        self._initial_grain = grain

    @property
    def grain(self) -> str:
        """The partition granularity of the table."""
        prefixes = (name.rpartition("=")[0] for name in self._root.names())
        return next(
            (prefix for prefix in prefixes if prefix in GRAINS), self._initial_grain
        )

    def dates(self) -> list[date]:
        """Return the written dates in ascending order. Daily partitions need no data scan."""
        if self.grain != "day":
            return collect_distinct_dates(self.read(), self.date_column)
        return [date.fromisoformat(name.partition("=")[2]) for name in self._folders()]

    def read_range(self, first: date, last: date = date.max) -> DataFrame:
        """Read the rows dated from ``first`` to ``last``, inclusive."""
        grain = self.grain
        lower_bound = _partition_name(grain, first)
        upper_bound = _partition_name(grain, last)
        df = self._scan(
            [name for name in self._folders() if lower_bound <= name <= upper_bound]
        )
        return df.where(
            f"{self.date_column} BETWEEN {date_literal(first)} AND {date_literal(last)}"
        )

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the rows for the given dates."""
        return self.read_folders(dates).where(date_in(self.date_column, dates))

    def read_folders(self, dates: Collection[date]) -> DataFrame:
        """Read all rows in the partitions that contain the given dates."""
        return self._scan(self._folders_of(dates))

    def dates_with_folder(self, dates: Collection[date]) -> set[date]:
        """Return the subset of ``dates`` whose partition exists."""
        grain = self.grain
        partitions = set(self._folders())
        return {day for day in dates if _partition_name(grain, day) in partitions}

    def append_new(self, df: DataFrame, dates: Collection[date] | None = None) -> None:
        """Append only the rows whose key is not already in the table."""
        self.finish_swap()
        with self._dates_of(df, dates) as affected_dates:
            existing_keys_df = self.read_dates(affected_dates).select(*self.key)
            self.append(df.join(existing_keys_df, self.key, "left_anti"))

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the given dates with ``df``. Input rows for other dates are ignored."""
        self.finish_swap()
        partitions = self._folders_of(dates)
        date_filter = date_in(self.date_column, dates)
        unchanged_df = self._scan([] if self.grain == "day" else partitions).where(
            f"NOT {date_filter}"
        )
        self._rewrite(
            partitions,
            unchanged_df.unionByName(df.where(date_filter).select(*self.columns)),
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: MergeFunction,
        dates: Collection[date] | None = None,
    ) -> None:
        """Write ``merge_fn(existing_df, df)``, reading only the affected partitions."""
        self.finish_swap()
        with self._dates_of(df, dates) as affected_dates:
            self._overwrite(merge_fn(self.read_folders(affected_dates), df))

    @contextmanager
    def _dates_of(
        self, df: DataFrame, dates: Collection[date] | None
    ) -> Iterator[Collection[date]]:
        """Yield the dates where ``df`` may overlap the table, caching it if a scan is needed."""
        if dates is not None or not self._folders():
            yield dates or []
        else:
            with cached(df):
                yield collect_distinct_dates(df, self.date_column)

    def _folders_of(self, dates: Collection[date]) -> list[str]:
        requested = {_partition_name(grain, day) for grain in GRAINS for day in dates}
        return [partition for partition in self._folders() if partition in requested]

    def _partitioning(self) -> tuple[str, str]:
        grain = self.grain
        return grain, partition_start_expr(grain, self.date_column)

    def _arrange(self, df: DataFrame, partition_col: str) -> DataFrame:
        # Rebalancing splits large partitions across tasks and writes small ones as a single file.
        return df.hint("rebalance", partition_col)

    def _sort(self, df: DataFrame, partition_col: str) -> DataFrame:
        # Sorting by key lets queries for a few stocks skip most Parquet pages.
        sort_columns = dict.fromkeys([partition_col, self.date_column, *self.key])
        if partition_col == "day":
            del sort_columns[self.date_column]
        return df.sortWithinPartitions(*sort_columns)


class StockBucketedTable(Table):
    """A table hash-partitioned by stock, for workloads that access data by stock rather than date.

    ``buckets`` applies only to a new table; an existing one infers it from its directory names.
    """

    _PREFIX = "bucket_of_"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: list[str],
        buckets: int = STOCK_BUCKETS,
    ):
        super().__init__(spark, path, columns, key)
        partitions = (
            name for name in self._root.names() if name.startswith(self._PREFIX)
        )
        bucket_counts = (
            int(name.removeprefix(self._PREFIX).partition("=")[0])
            for name in partitions
        )
        self.buckets = next(bucket_counts, buckets)

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the stocks in ``df``."""
        return df.selectExpr(f"collect_set({self._partitioning()[1]})").first()[0]

    def read_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Read the rows in the given buckets."""
        return self._scan(self._folders_of(buckets))

    def merge(self, df: DataFrame, merge_fn: MergeFunction) -> None:
        """Write ``merge_fn(existing_df, df)``, reading only the affected buckets."""
        self.finish_swap()
        with cached(df):
            self._overwrite(merge_fn(self.read_buckets(self.buckets_of(df)), df))

    def compact(
        self,
        buckets: Collection[int],
        compact_fn: Callable[[DataFrame], DataFrame],
        max_appends: int,
    ) -> None:
        """Compact any of the given buckets with files from more than ``max_appends`` writes.

        ``compact_fn`` receives the rows of those buckets and returns the rows to retain.
        """

        def count_writes(partition: str) -> int:
            # Spark names output files part-<task>-<write ID>.<suffix>.
            names = (self._root / partition).names()
            return len({name.split("-", 2)[-1].partition(".")[0] for name in names})

        self.finish_swap()
        if fragmented := [
            name
            for name in self._folders_of(buckets)
            if count_writes(name) > max_appends
        ]:
            self._rewrite(fragmented, compact_fn(self._scan(fragmented)))

    def _folders_of(self, buckets: Collection[int]) -> list[str]:
        requested = {f"{self._partitioning()[0]}={bucket}" for bucket in buckets}
        return [partition for partition in self._folders() if partition in requested]

    def _partitioning(self) -> tuple[str, str]:
        return (
            f"{self._PREFIX}{self.buckets}",
            f"int(pmod(xxhash64(stock_id), {self.buckets}))",
        )

    def _arrange(self, df: DataFrame, partition_col: str) -> DataFrame:
        return df.hint("rebalance", partition_col)

    def _sort(self, df: DataFrame, partition_col: str) -> DataFrame:
        return df.sortWithinPartitions(partition_col, "stock_id")


def partition_start_expr(grain: str, date_expr: str) -> str:
    """Return a SQL expression that truncates a date to the start of its partition."""
    return date_expr if grain == "day" else f"trunc({date_expr}, '{grain}')"


def _partition_name(grain: str, day: date) -> str:
    start_dates = {
        "day": day,
        "month": day.replace(day=1),
        "year": day.replace(month=1, day=1),
    }
    return f"{grain}={start_dates[grain]}"
