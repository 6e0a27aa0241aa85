"""Shared streaming utilities: replay a table as a stream and process a stream in micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.runtime import is_local, new_scratch_path
from ledgerflow.sources.folders import Folder

DEFAULT_INCREMENTS = 3
# A cluster may have only a few of its executors when a stream first starts.
MIN_STATE_PARTITIONS = 200

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def replay_as_stream(
    rows: DataFrame, folder: str | None = None, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Read a table as a Parquet file stream, in roughly ``increments`` micro-batches.

    The table is read in place if ``folder`` has enough files. Otherwise it is first written to a scratch directory.
    """
    spark = rows.sparkSession
    file_count = len(rows.inputFiles())
    if not (folder and Folder(spark, folder).is_folder() and file_count >= increments):
        folder = new_scratch_path(spark, "spool")
        rows.write.option("maxRecordsPerFile", ceil(rows.count() / increments)).parquet(
            folder
        )
        file_count = len(spark.read.schema(rows.schema).parquet(folder).inputFiles())
    return (
        spark.readStream.schema(rows.schema)
        .option("maxFilesPerTrigger", ceil(file_count / increments))
        .parquet(folder)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows across the entire stream.

    Streaming deduplication shuffles all copies of a row to one task, so each Arrow batch is deduplicated locally first.
    """

    # Nested so that it is pickled by value and executors don't need this package installed.
    def deduplicate_batches(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    every: str | None = None,
    state_partitions: int | None = None,
    close_stores: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``process_batch``. A restart may replay the last batch.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such as "1 minute".
    ``state_partitions`` cannot change after the first run, so size it for the expected state. It defaults to the
    session's shuffle partitions if set, otherwise to one per core with a minimum of MIN_STATE_PARTITIONS on a cluster.

    Open state stores hold native memory even after the query terminates. ``close_stores`` frees it after each task,
    at the cost of reloading the state for every micro-batch.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    with _state_settings(stream.sparkSession, state_partitions, close_stores):
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


@contextmanager
def _state_settings(
    spark: SparkSession, partitions: int | None, close_stores: bool
) -> Iterator[None]:
    """Set state store configs for queries started inside the block. Uses RocksDB unless the session sets a provider."""
    sc = spark.sparkContext
    min_partitions = 1 if is_local(spark) else MIN_STATE_PARTITIONS
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Each store would otherwise preallocate several megabytes of disk, regardless of its size.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        "spark.sql.streaming.stateStore.unloadOnCommit": str(close_stores).lower(),
        _SHUFFLE_PARTITIONS_CONF: str(max(sc.defaultParallelism, min_partitions)),
    }
    original_conf = {name: spark.conf.get(name, None) for name in defaults}
    overrides = {
        name: value for name, value in defaults.items() if original_conf[name] is None
    }
    if partitions:
        overrides[_SHUFFLE_PARTITIONS_CONF] = str(partitions)
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            if original_conf[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_conf[name])
