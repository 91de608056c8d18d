"""Helpers for starting streaming queries on a warehouse and replaying stored tables as streams."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from afterbell.session import run_concurrently
from afterbell.sources.filesystem import Folder
from afterbell.sources.landing import Landing
from afterbell.sources.scratch import scratch_path
from afterbell.sources.warehouse import Warehouse

REPLAY_BATCHES = 3


def start_foreach_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Hand each batch of a stream to ``handle``, saving progress in the warehouse under ``name``.

    With an ``interval`` such as ``"1 minute"`` the query keeps running. Without one it works off
    what has arrived and stops; starting it again resumes from there.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/progress/{name}")
        .trigger(**trigger)
        .start()
    )


def _with_batch_no(df: DataFrame, num_batches: int) -> DataFrame:
    """Assign ``batch_no`` by hashing the first column, so that rows arrive in arbitrary order."""
    return df.selectExpr(
        "*", f"pmod(xxhash64({df.columns[0]}), {num_batches}) AS batch_no"
    )


def replay_tables(
    spark: SparkSession,
    tables: list[DataFrame],
    start_query: Callable[..., StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay tables through a streaming job in batches, restarting the query for each batch.

    ``start_query`` takes one stream per table and returns a query that terminates once it has
    processed all available data.
    """
    roots = [Folder(spark, scratch_path(spark, "replay")) for _ in tables]

    def stage_table(df: DataFrame, root: Folder) -> DataFrame:
        _with_batch_no(df, num_batches).write.partitionBy("batch_no").parquet(
            (root / "held").path
        )
        input_dir = root / "inbox"
        input_dir.create()
        return spark.readStream.schema(df.schema).parquet(
            input_dir.path, recursiveFileLookup=True
        )

    streams = run_concurrently(
        spark, *(partial(stage_table, *pair) for pair in zip(tables, roots))
    )
    for batch_no in range(num_batches):
        for root in roots:
            staged_dir = root / f"held/batch_no={batch_no}"
            if staged_dir.exists():
                staged_dir.move_to(root / f"inbox/{batch_no}")
        start_query(*streams).awaitTermination()


def replay_files(
    landing: Landing,
    files: DataFrame,
    start_query: Callable[[], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Write feed files to the landing zone in batches, running the job to completion after each."""
    batched_files = _with_batch_no(files, num_batches)
    for batch_no in range(num_batches):
        landing.land(batched_files.where(f"batch_no = {batch_no}"))
        start_query().awaitTermination()
