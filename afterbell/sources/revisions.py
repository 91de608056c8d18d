"""Merge-on-read row-level updates for date-partitioned tables.

One late correction affects 60 weeks of a stock's indicators, or about 300 daily partitions shared
by all stocks. To avoid rewriting them, changes are appended to a small table of *deltas*: new row
versions and tombstones, numbered by revision. Readers merge the deltas with the base table, and
compaction rewrites a partition once it has enough deltas to justify the cost.

The rename that commits a revision is the only step that changes the rows visible to readers.
"""

import math
from collections.abc import Callable, Collection
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions.calendar import collect_distinct_dates
from afterbell.functions.sql import date_in, summarize
from afterbell.operators.bars import keep_first
from afterbell.operators.skew import bloom_prefilter
from afterbell.schemas import Columns
from afterbell.session import cached, run_concurrently
from afterbell.sources.filesystem import Folder
from afterbell.sources.tables import DatePartitionedTable, partition_start_expr

# Compact a partition once its ratio of delta rows to base rows reaches this value. This limits
# amortized write amplification to 5x, and read overhead to one delta per four base rows.
COMPACTION_RATIO = 0.25
# Merge a month's deltas into new files once they span more than this many revisions.
MOST_REVISIONS = 16

# Target number of rows per task when writing a revision.
_ROWS_PER_TASK = 250_000

_UNCOMMITTED = ".open"

# Reads the same dates from either the base table or the deltas.
_TableReader = Callable[[DatePartitionedTable], DataFrame]


class RevisedTable:
    """A date-partitioned ``base`` table with ``deltas`` that override its rows on read.

    Deltas are stored under ``_revisions``, partitioned by month, and exist only for dates that have
    a base partition. Keys must not be null. As with other tables, concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: list[str],
        grain: str = "day",
    ):
        self.base = DatePartitionedTable(spark, path, columns, key, grain=grain)
        self.spark, self.path, self.columns, self.key = (
            spark,
            self.base.path,
            columns,
            key,
        )
        metadata_columns = {"revision": "bigint", "deleted": "boolean"}
        self.deltas = DatePartitionedTable(
            spark,
            f"{self.path}/_revisions/rows",
            columns | metadata_columns,
            key,
            grain="month",
        )
        self._ledger = Folder(spark, f"{self.path}/_revisions/ledger")

    @property
    def grain(self) -> str:
        """The partition granularity of the base table."""
        return self.base.grain

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self.base.exists()

    def dates(self) -> list[date]:
        """Return the dates written to the table, in ascending order."""
        return (
            self.base.dates()
            if self.grain == "day"
            else collect_distinct_dates(self.read())
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest committed revision. Call again after a write."""
        return self._merged(DatePartitionedTable.read)

    def read_range(self, first: date, last: date = date.max) -> DataFrame:
        """Read the rows dated from ``first`` to ``last``, inclusive."""
        return self._merged(lambda table: table.read_range(first, last))

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the rows for the given dates."""
        return self._merged(_make_date_reader(dates))

    def changes(self, *columns: str) -> DataFrame:
        """Return the key and the ``old`` and ``new`` values of each row with uncompacted changes.

        Both values are structs of the given columns (all columns by default). ``old`` is null for
        inserts, and ``new`` is null for deletes.
        """
        row_struct = f"struct({', '.join(columns or self.columns)})"
        committed_df = self._committed()
        deltas_df = self.deltas.read_dates([]) if committed_df is None else committed_df
        base_df = self.base.read_dates(collect_distinct_dates(deltas_df))
        latest_df = self._latest(deltas_df)
        old_df = bloom_prefilter(base_df, deltas_df, self.key[:1]).selectExpr(
            *self.key, f"{row_struct} AS old"
        )
        new_df = latest_df.selectExpr(
            *self.key, f"IF(deleted, NULL, {row_struct}) AS new"
        )
        return old_df.join(new_df, self.key, "right")

    def finish_swap(self) -> None:
        """Recover partitions left missing by a crash during an overwrite."""
        self.base.finish_swap()
        self.deltas.finish_swap()

    def append(self, rows: DataFrame) -> None:
        """Append rows directly to the base table. Their keys must not already exist."""
        self.finish_swap()
        if (committed_df := self._committed()) is not None:
            # Compact first, as a tombstone would hide a new row with the same key.
            tombstones_df = committed_df.where("deleted").join(
                rows, self.key, "left_semi"
            )
            self.fold(collect_distinct_dates(tombstones_df))
        self.base.append(rows)

    def upsert(
        self, rows: DataFrame, removed: DataFrame | None = None, cache: bool = True
    ) -> None:
        """Upsert ``rows`` and delete any other keys in ``removed``, without rewriting files.

        Changes to existing partitions are committed atomically as one revision. The remaining rows
        are then written to new base partitions. The input is read more than once, so disable
        ``cache`` only if it is already cached.
        """
        self.finish_swap()
        changes = rows.selectExpr(*self.columns, "false AS deleted")
        if removed is not None:
            tombstones_df = removed.selectExpr(*self.key, "true AS deleted")
            changes = changes.unionByName(tombstones_df, allowMissingColumns=True)
        if not self.exists():
            self.base.append(rows)
            return
        with cached(changes) if cache else nullcontext():
            dates, row_count = changes.selectExpr(
                "collect_set(trade_date)", "count(*)"
            ).collect()[0]
            if existing_dates := self.base.dates_with_folder(dates):
                revision_df = changes.where(date_in("trade_date", existing_dates))
                self._commit(
                    revision_df.coalesce(math.ceil(row_count / _ROWS_PER_TASK))
                )
            if new_dates := set(dates) - existing_dates:
                self.base.append(
                    changes.where(f"{date_in('trade_date', new_dates)} AND NOT deleted")
                )

    def replace_dates(self, rows: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the given dates with ``rows``. Input rows for other dates are ignored."""
        revised_dates = self._supersede(rows, _make_date_reader(dates))
        self.base.replace_dates(rows, dates)
        self._drop_deltas(revised_dates)

    def replace(self, rows: DataFrame, spread: bool = False) -> None:
        """Overwrite the entire table with ``rows``."""
        revised_dates = self._supersede(rows, DatePartitionedTable.read)
        self.base.replace(rows, spread)
        self._drop_deltas(revised_dates)

    def fold(self, dates: Collection[date]) -> None:
        """Merge the deltas for the given dates into the base table, then drop them."""
        if dates:
            self.finish_swap()
            self.base.replace_dates(self.read_dates(dates), dates)
            self._drop_deltas(dates)

    def backlog(self) -> DataFrame:
        """Return ``dates``, ``delta_rows`` and ``base_rows`` for each ``folder`` with deltas."""
        partition_expr = f"{partition_start_expr(self.grain, 'trade_date')} AS folder"
        delta_stats_df = summarize(
            self.deltas.read(),
            [partition_expr],
            dates="collect_set(trade_date)",
            delta_rows="count(*)",
        )
        base_df = self.base.read_folders(collect_distinct_dates(self.deltas.read()))
        base_stats_df = summarize(base_df, [partition_expr], base_rows="count(*)")
        return delta_stats_df.join(base_stats_df, "folder", "left").fillna(0)

    def compact(self, share: float = COMPACTION_RATIO) -> list[date]:
        """Compact partitions whose delta-to-base row ratio is at least ``share`` (0 for all).

        In months with too many revisions, the remaining deltas are merged into a single revision.
        Return the dates whose deltas were merged into the base table.
        """
        self.finish_swap()
        if not self.deltas.read().inputFiles():
            return []
        eligible_df = self.backlog().where(f"delta_rows >= {float(share)}D * base_rows")
        fragmented_df = summarize(
            self.deltas.read(),
            [partition_start_expr("month", "trade_date")],
            dates="collect_set(trade_date)",
            revisions="size(collect_set(revision))",
        ).where(f"revisions > {MOST_REVISIONS}")
        eligible_dates, fragmented_dates = run_concurrently(
            self.spark,
            lambda: _collect_dates(eligible_df),
            lambda: _collect_dates(fragmented_df),
        )
        self.fold(eligible_dates)
        if (
            committed_df := self._committed(_make_date_reader(fragmented_dates))
        ) is not None:
            merged_df = self._latest(committed_df).selectExpr(
                *self.columns, "0 AS revision", "deleted"
            )
            self.deltas.replace_dates(merged_df, fragmented_dates)
        return eligible_dates

    def _revisions(self) -> dict[int, bool]:
        """Map the number of every started revision to whether it was committed."""
        names = self._ledger.names()
        return {int(name.removesuffix(_UNCOMMITTED)): name.isdigit() for name in names}

    def _commit(self, changes: DataFrame) -> None:
        """Commit changes as a new revision. Numbers of aborted revisions are never reused."""
        revision = max(self._revisions(), default=0) + 1
        entry = self._ledger / f"{revision}{_UNCOMMITTED}"
        entry.create()
        # Skip the shuffle: each task covers few months, so it can write one file per month.
        self.deltas.append(changes.selectExpr("*", f"{revision} AS revision"), True)
        entry.move_to(self._ledger / str(revision))

    def _committed(
        self, reader: _TableReader = DatePartitionedTable.read
    ) -> DataFrame | None:
        """Return the committed deltas, or None if there are no delta files to read.

        The ledger is listed before the data files, so no file of a committed revision is missed.
        """
        if (
            not (revisions := self._revisions())
            or not (deltas_df := reader(self.deltas)).inputFiles()
        ):
            return None
        exclude_uncommitted = (
            f"revision != {revision}"
            for revision, committed in revisions.items()
            if not committed
        )
        return deltas_df.where(
            " AND ".join([f"revision <= {max(revisions)}", *exclude_uncommitted])
        )

    def _latest(self, deltas_df: DataFrame) -> DataFrame:
        return keep_first(deltas_df, self.key, "revision DESC, deleted")

    def _merged(self, reader: _TableReader) -> DataFrame:
        """Apply the committed deltas to the base rows.

        Spark broadcasts the changed keys if the delta files are small, and shuffles otherwise.
        """
        committed_df = self._committed(reader)
        base_df = reader(self.base)
        if committed_df is None:
            return base_df
        unchanged_df = base_df.join(
            committed_df.select(*self.key), self.key, "left_anti"
        ).select(*self.columns)
        return unchanged_df.union(
            self._latest(committed_df).where("NOT deleted").select(*self.columns)
        )

    def _supersede(self, rows: DataFrame, reader: _TableReader) -> list[date]:
        """Sync the selected dates that have deltas to ``rows``, and return those dates.

        Otherwise, a crash after overwriting the base would leave stale deltas masking the new rows.
        """
        self.finish_swap()
        if (committed_df := self._committed(reader)) is None:
            return []
        if revised_dates := collect_distinct_dates(committed_df):
            new_df = rows.where(date_in("trade_date", revised_dates))
            self.upsert(
                new_df,
                removed=self.read_dates(revised_dates).join(
                    new_df, self.key, "left_anti"
                ),
            )
        return revised_dates

    def _drop_deltas(self, dates: Collection[date]) -> None:
        if dates:
            self.deltas.replace_dates(self.deltas.read_dates([]), dates)


def _make_date_reader(dates: Collection[date]) -> _TableReader:
    return lambda table: table.read_dates(dates)


def _collect_dates(groups_df: DataFrame) -> list[date]:
    return collect_distinct_dates(groups_df.selectExpr("explode(dates) AS trade_date"))
